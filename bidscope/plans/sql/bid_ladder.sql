SELECT slot, builder_pubkey, count(DISTINCT block_hash) AS n_bids, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms,
       min(value) AS min_value, max(value) AS max_value, CAST(CAST(max(value) AS HUGEINT) - CAST(min(value) AS HUGEINT) AS DECIMAL(38,0)) AS raise
FROM (SELECT DISTINCT * FROM builder_bids) WHERE slot IS NOT NULL AND builder_pubkey IS NOT NULL AND value IS NOT NULL
GROUP BY slot, builder_pubkey
