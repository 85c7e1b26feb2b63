SELECT block_hash, CAST(count(DISTINCT url) AS INTEGER) AS n_relays, count(*) AS n_rows,
       min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms, max(timestamp_ms) - min(timestamp_ms) AS spread_ms,
       CAST(count(DISTINCT value) AS INTEGER) AS n_values
FROM builder_bids WHERE block_hash IS NOT NULL GROUP BY block_hash
