WITH b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM builder_bids),
     s AS (SELECT max(slot) AS cur FROM best_bids),
     r AS (SELECT coalesce(s.cur, b.lo - 1) AS after_slot, b.hi - 2 AS horizon FROM b, s)
SELECT after_slot, horizon,
       CASE WHEN horizon IS NULL OR after_slot IS NULL THEN 0
            ELSE greatest(horizon - after_slot, 0) END AS n_slots
FROM r
