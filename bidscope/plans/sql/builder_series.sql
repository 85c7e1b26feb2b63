WITH pick AS (
  SELECT builder_pubkey FROM best_bids WHERE url <> 'N/A'
  GROUP BY builder_pubkey ORDER BY count(*) DESC, builder_pubkey LIMIT 1
),
s AS (
  SELECT slot, CAST(max(highest_value) AS HUGEINT) AS w
  FROM best_bids WHERE builder_pubkey = (SELECT builder_pubkey FROM pick)
  GROUP BY slot
)
SELECT slot,
       CAST(CAST(w // 1000000000000000000 AS VARCHAR) || '.' ||
            lpad(CAST(w % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS max_bid_eth,
       CAST(CAST(CAST(w // 1000000000000000000 AS VARCHAR) || '.' ||
            lpad(CAST(w % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS DOUBLE) AS max_bid
FROM s
ORDER BY slot
