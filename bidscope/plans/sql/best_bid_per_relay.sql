WITH b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM builder_bids),
     s AS (SELECT max(slot) AS cur FROM best_bids),
     r AS (SELECT coalesce(s.cur, b.lo - 1) AS after_slot, b.hi - 2 AS horizon FROM b, s)
SELECT slot, builder_pubkey, url, max(value) AS highest_value
FROM builder_bids, r
WHERE slot > r.after_slot AND slot <= r.horizon
  AND builder_pubkey IS NOT NULL AND value IS NOT NULL
GROUP BY slot, builder_pubkey, url
