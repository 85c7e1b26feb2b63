WITH pick AS (SELECT builder_pubkey FROM builder_bids WHERE builder_pubkey IS NOT NULL
              GROUP BY builder_pubkey ORDER BY count(*) DESC, builder_pubkey LIMIT 1),
w AS (SELECT slot, block_hash, max(builder_pubkey) AS wb, max(value) AS wv FROM delivered_payloads GROUP BY slot, block_hash),
m AS (SELECT slot, max(value) AS best FROM builder_bids
      WHERE builder_pubkey = (SELECT builder_pubkey FROM pick) AND value IS NOT NULL GROUP BY slot)
SELECT w.slot, wb AS winning_builder, CAST(CASE WHEN CAST(wv AS HUGEINT) < 0 THEN '-' ELSE '' END || CAST(abs(CAST(wv AS HUGEINT)) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(wv AS HUGEINT)) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS winning_eth, CAST(CASE WHEN CAST(best AS HUGEINT) < 0 THEN '-' ELSE '' END || CAST(abs(CAST(best AS HUGEINT)) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(best AS HUGEINT)) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS builder_best_eth,
       CAST(CASE WHEN CAST(CAST(wv AS HUGEINT) - CAST(best AS HUGEINT) AS HUGEINT) < 0 THEN '-' ELSE '' END || CAST(abs(CAST(CAST(wv AS HUGEINT) - CAST(best AS HUGEINT) AS HUGEINT)) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(CAST(wv AS HUGEINT) - CAST(best AS HUGEINT) AS HUGEINT)) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS gap_eth,
       wb = (SELECT builder_pubkey FROM pick) AS builder_won
FROM w LEFT JOIN m ON m.slot = w.slot
