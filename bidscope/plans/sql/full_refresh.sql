WITH b AS (SELECT min(slot) AS lo, max(slot) - 2 AS hi FROM builder_bids),
reg AS (SELECT DISTINCT builder_pubkey FROM builder_bids WHERE builder_pubkey IS NOT NULL),
slots AS (SELECT unnest(range(lo, hi + 1)) AS slot FROM b),
real AS (SELECT slot, builder_pubkey, max(value) AS highest_value, url FROM builder_bids, b
         WHERE slot >= b.lo AND slot <= b.hi AND builder_pubkey IS NOT NULL AND value IS NOT NULL
         GROUP BY slot, builder_pubkey, url)
SELECT slot, builder_pubkey, highest_value, url FROM real
UNION ALL
SELECT slots.slot, reg.builder_pubkey, CAST(0 AS DECIMAL(38,0)), 'N/A' FROM slots, reg
WHERE NOT EXISTS (SELECT 1 FROM real WHERE real.slot = slots.slot AND real.builder_pubkey = reg.builder_pubkey)
