WITH b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM builder_bids),
     s AS (SELECT max(slot) AS cur FROM best_bids),
     r AS (SELECT coalesce(s.cur, b.lo - 1) AS after_slot, b.hi - 2 AS horizon FROM b, s),
g AS (
  SELECT slot, builder_pubkey, url,
         max(CASE WHEN timestamp_ms IS NOT NULL AND timestamp_ms <= ((1689423733 + (slot - 6884807) * 12) * 1000) THEN value END) AS highest_value,
         count(*) FILTER (WHERE timestamp_ms IS NULL OR timestamp_ms > ((1689423733 + (slot - 6884807) * 12) * 1000)) AS n_dropped
  FROM builder_bids, r
  WHERE slot > r.after_slot AND slot <= r.horizon AND builder_pubkey IS NOT NULL
  GROUP BY slot, builder_pubkey, url
)
SELECT * FROM g WHERE highest_value IS NOT NULL
