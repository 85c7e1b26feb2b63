WITH reg AS (SELECT DISTINCT builder_pubkey FROM all_builder_pubkeys),
c AS (SELECT slot, builder_pubkey, highest_value, url, count(*) AS copies FROM best_bids GROUP BY ALL),
p AS (SELECT slot, builder_pubkey, sum(copies) AS n_rows, max(copies) AS mc,
             bool_or(url = 'N/A') AS hz, bool_or(url <> 'N/A') AS hr FROM c GROUP BY slot, builder_pubkey),
b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM best_bids),
slots AS (SELECT unnest(range(lo, hi + 1)) AS slot FROM b)
SELECT slot, builder_pubkey, 'repeated_row' AS problem, CAST(n_rows AS BIGINT) AS n_rows FROM p WHERE mc > 1
UNION ALL
SELECT slot, builder_pubkey, 'zero_with_real', CAST(n_rows AS BIGINT) FROM p WHERE hz AND hr
UNION ALL
SELECT slot, builder_pubkey, 'unregistered', CAST(n_rows AS BIGINT) FROM p WHERE builder_pubkey NOT IN (SELECT builder_pubkey FROM reg)
UNION ALL
SELECT slots.slot, reg.builder_pubkey, 'missing', CAST(0 AS BIGINT) FROM slots, reg
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.slot = slots.slot AND p.builder_pubkey = reg.builder_pubkey)
