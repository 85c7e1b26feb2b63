WITH RECURSIVE named AS (
  SELECT builder_pubkey AS k, nullif(regexp_replace(lower(nfc_normalize(trim(builder_name))), '\s+', ' ', 'g'), '') AS entity
  FROM builder_names WHERE builder_pubkey IS NOT NULL
),
keys AS (SELECT builder_pubkey AS k FROM builder_bids WHERE builder_pubkey IS NOT NULL UNION SELECT k FROM named),
tags AS (
  SELECT builder_pubkey AS k, 'block ' || block_hash AS tag FROM builder_bids WHERE builder_pubkey IS NOT NULL AND block_hash IS NOT NULL
  UNION SELECT k, 'name ' || entity FROM named WHERE entity IS NOT NULL
),
links AS (SELECT DISTINCT a.k AS a, b.k AS b FROM tags a JOIN tags b ON a.tag = b.tag AND a.k <> b.k),
reach AS (SELECT k AS a, k AS b FROM keys UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT a AS builder_pubkey, min(b) AS operator_key, count(DISTINCT b) AS n_keys, min(entity) AS operator_name
FROM reach LEFT JOIN named ON named.k = reach.b GROUP BY a
