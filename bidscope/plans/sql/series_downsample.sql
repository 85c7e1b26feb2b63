WITH s AS (
  SELECT builder_pubkey, slot, CAST(max(highest_value) AS HUGEINT) AS w
  FROM best_bids GROUP BY builder_pubkey, slot
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY builder_pubkey ORDER BY slot) AS position,
         count(*) OVER (PARTITION BY builder_pubkey) AS cnt
  FROM s
)
SELECT builder_pubkey, slot, CAST(position AS INTEGER) AS position,
       CAST(CAST(w // 1000000000000000000 AS VARCHAR) || '.' ||
            lpad(CAST(w % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS max_bid_eth
FROM n
WHERE (position - 1) % greatest(1, cnt // 10) = 0
