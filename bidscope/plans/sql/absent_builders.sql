WITH b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM builder_bids),
     s AS (SELECT max(slot) AS cur FROM best_bids),
     r AS (SELECT coalesce(s.cur, b.lo - 1) AS after_slot, b.hi - 2 AS horizon FROM b, s),
     reg AS (
       SELECT builder_pubkey FROM all_builder_pubkeys
       UNION
       SELECT builder_pubkey FROM builder_bids WHERE builder_pubkey IS NOT NULL
     ),
     slots AS (SELECT unnest(range(r.after_slot + 1, r.horizon + 1)) AS slot FROM r),
     real AS (
       SELECT DISTINCT slot, builder_pubkey FROM builder_bids, r
       WHERE slot > r.after_slot AND slot <= r.horizon
         AND builder_pubkey IS NOT NULL AND value IS NOT NULL
     )
SELECT slots.slot, reg.builder_pubkey, CAST(0 AS DECIMAL(38,0)) AS highest_value, 'N/A' AS url
FROM slots, reg
WHERE NOT EXISTS (
  SELECT 1 FROM real WHERE real.slot = slots.slot AND real.builder_pubkey = reg.builder_pubkey
)
