WITH d AS (SELECT DISTINCT p.slot, p.block_hash, p.url, p.value,
             coalesce(regexp_replace(lower(nfc_normalize(trim(n.builder_name))), '\s+', ' ', 'g'), p.builder_pubkey) AS entity,
             to_timestamp(1689423733 + (p.slot - 6884807) * 12)::DATE AS day
           FROM delivered_payloads p LEFT JOIN builder_names n USING (builder_pubkey)),
u AS (SELECT * FROM d UNION ALL SELECT DISTINCT slot, block_hash, NULL, value, entity, day FROM d),
g AS (SELECT day, url, entity, count(*) AS n, CAST(sum(value) AS HUGEINT) AS v FROM u GROUP BY day, url, entity
      UNION ALL SELECT day, url, NULL, count(*), CAST(sum(value) AS HUGEINT) FROM u GROUP BY day, url)
SELECT g.day, g.url, g.entity, g.n, CAST(CASE WHEN g.v < 0 THEN '-' ELSE '' END || CAST(abs(g.v) // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST(abs(g.v) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18)), g.n / t.n
FROM g JOIN g t ON t.entity IS NULL AND t.day = g.day AND t.url IS NOT DISTINCT FROM g.url
