WITH b AS (SELECT * FROM builder_bids WHERE slot IS NOT NULL AND builder_pubkey IS NOT NULL AND value IS NOT NULL),
t AS (SELECT slot, url, max(value) AS top, count(DISTINCT builder_pubkey) AS nb FROM b GROUP BY slot, url)
SELECT t.slot, t.url, t.top AS top_value, CAST(CASE WHEN CAST(t.top AS HUGEINT) < 0 THEN '-' ELSE '' END || CAST(abs(CAST(t.top AS HUGEINT)) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST(abs(CAST(t.top AS HUGEINT)) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS top_eth,
       (SELECT min(builder_pubkey) FROM b WHERE b.slot = t.slot AND b.url = t.url AND b.value = t.top) AS top_builder,
       t.nb AS n_builders
FROM t
