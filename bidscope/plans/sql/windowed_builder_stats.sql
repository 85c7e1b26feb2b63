WITH s AS (
  SELECT builder_pubkey, slot, max(highest_value) AS w
  FROM best_bids GROUP BY builder_pubkey, slot
),
g AS (
  SELECT builder_pubkey, CAST(floor(slot / 75) * 75 AS BIGINT) AS window_start,
         count(*) AS n_slots, count(*) FILTER (WHERE w > 0) AS n_bid_slots,
         CAST(max(w) AS HUGEINT) AS mx, avg(CAST(w AS DOUBLE)) AS av
  FROM s GROUP BY 1, 2
)
SELECT builder_pubkey, window_start, n_slots, n_bid_slots,
       CAST(CAST(mx // 1000000000000000000 AS VARCHAR) || '.' ||
            lpad(CAST(mx % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS max_eth,
       av / 1e18 AS avg_eth
FROM g
