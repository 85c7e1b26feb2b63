WITH named AS (SELECT builder_pubkey, trim(builder_name) AS name FROM builder_names),
b AS (SELECT slot, count(*) AS n, count(DISTINCT builder_pubkey) AS k,
        CAST(max(value) FILTER (builder_pubkey IS NOT NULL) AS HUGEINT) AS v FROM builder_bids WHERE slot IS NOT NULL GROUP BY slot),
t AS (SELECT b.slot, min(r.builder_pubkey) AS top FROM b JOIN builder_bids r ON r.slot = b.slot AND r.value = b.v GROUP BY b.slot),
d AS (SELECT slot, min(builder_pubkey) AS won, CAST(max(value) AS HUGEINT) AS w FROM delivered_payloads GROUP BY slot)
SELECT slot, to_timestamp(1689423733 + (slot - 6884807) * 12), coalesce(n, 0), coalesce(k, 0),
       coalesce(x.name, top), CAST(CASE WHEN v < 0 THEN '-' ELSE '' END || CAST(abs(v) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST(abs(v) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)), coalesce(y.name, won), CAST(CASE WHEN w < 0 THEN '-' ELSE '' END || CAST(abs(w) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST(abs(w) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18))
FROM b FULL JOIN d USING (slot) LEFT JOIN t USING (slot) LEFT JOIN named x ON x.builder_pubkey = top LEFT JOIN named y ON y.builder_pubkey = won
