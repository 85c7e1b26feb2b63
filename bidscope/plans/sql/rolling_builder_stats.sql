WITH s AS (
  SELECT builder_pubkey, slot, max(highest_value) AS w
  FROM best_bids GROUP BY builder_pubkey, slot
),
r AS (
  SELECT builder_pubkey, slot,
         count(*) OVER f AS n_in_frame,
         CAST(max(w) OVER f AS HUGEINT) AS mx,
         avg(CAST(w AS DOUBLE)) OVER f AS av
  FROM s
  WINDOW f AS (PARTITION BY builder_pubkey ORDER BY slot RANGE BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT builder_pubkey, slot, CAST(n_in_frame AS INTEGER) AS n_in_frame,
       CAST(CAST(mx // 1000000000000000000 AS VARCHAR) || '.' ||
            lpad(CAST(mx % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS roll_max_eth,
       av / 1e18 AS roll_avg_eth
FROM r
