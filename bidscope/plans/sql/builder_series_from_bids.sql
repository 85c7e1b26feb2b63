WITH pick AS (
  SELECT builder_pubkey FROM builder_bids WHERE builder_pubkey IS NOT NULL
  GROUP BY builder_pubkey ORDER BY count(*) DESC, builder_pubkey LIMIT 1
),
b AS (SELECT min(slot) - 1 AS after_slot, max(slot) - 2 AS horizon FROM builder_bids),
slots AS (SELECT unnest(range(b.after_slot + 1, b.horizon + 1)) AS slot FROM b),
v AS (
  SELECT slot, CAST(max(value) AS HUGEINT) AS w FROM builder_bids
  WHERE builder_pubkey = (SELECT builder_pubkey FROM pick) AND value IS NOT NULL
  GROUP BY slot
)
SELECT slots.slot,
       CAST(CAST(coalesce(v.w, 0) // 1000000000000000000 AS VARCHAR) || '.' ||
            lpad(CAST(coalesce(v.w, 0) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS max_bid_eth,
       v.w IS NOT NULL AS had_bid
FROM slots LEFT JOIN v ON v.slot = slots.slot
