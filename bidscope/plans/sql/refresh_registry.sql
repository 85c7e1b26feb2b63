SELECT builder_pubkey FROM all_builder_pubkeys
UNION
SELECT builder_pubkey FROM builder_bids WHERE builder_pubkey IS NOT NULL
