WITH k AS (SELECT DISTINCT builder_pubkey FROM builder_bids WHERE builder_pubkey IS NOT NULL)
SELECT k.builder_pubkey, coalesce(trim(n.builder_name), k.builder_pubkey) AS display_name,
       coalesce(regexp_replace(lower(nfc_normalize(trim(n.builder_name))), '\s+', ' ', 'g'), k.builder_pubkey) AS entity
FROM k LEFT JOIN builder_names n ON n.builder_pubkey = k.builder_pubkey
