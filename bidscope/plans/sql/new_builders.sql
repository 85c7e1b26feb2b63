SELECT DISTINCT b.builder_pubkey
FROM builder_bids b
WHERE b.builder_pubkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM all_builder_pubkeys r WHERE r.builder_pubkey = b.builder_pubkey)
