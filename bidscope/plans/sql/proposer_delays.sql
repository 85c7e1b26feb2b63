WITH w AS (SELECT slot, block_hash, max(proposer_pubkey) AS proposer_pubkey, max(value) AS value,
                  (1689423733 + (slot - 6884807) * 12) * 1000 AS start_ms
           FROM delivered_payloads GROUP BY slot, block_hash),
f AS (SELECT *, (SELECT min(timestamp_ms) FROM builder_bids b WHERE b.block_hash = w.block_hash) - start_ms AS seen,
             (SELECT max(value) FROM builder_bids b WHERE b.slot = w.slot AND b.timestamp_ms <= w.start_ms) AS known
      FROM w WHERE proposer_pubkey IS NOT NULL),
p AS (SELECT proposer_pubkey, count(*) AS n_blocks, count(seen) AS n_seen, count(*) FILTER (seen > 0) AS n_delayed,
       max(seen) FILTER (seen > 0) AS max_delay_ms,
       coalesce(sum(CAST(value AS HUGEINT) - coalesce(CAST(known AS HUGEINT), 0)) FILTER (seen > 0), 0)::HUGEINT AS wei
      FROM f GROUP BY proposer_pubkey)
SELECT * EXCLUDE (wei), CAST(CASE WHEN wei < 0 THEN '-' ELSE '' END || CAST(abs(wei) // 1000000000000000000 AS VARCHAR) || '.' ||
       lpad(CAST(abs(wei) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS extra_eth
FROM p
