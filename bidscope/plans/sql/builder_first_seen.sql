SELECT b.builder_pubkey, min(slot) AS first_slot, max(slot) AS last_slot, min(timestamp_ms) AS first_ms,
       count(DISTINCT url) AS n_relays,
       EXISTS (SELECT 1 FROM all_builder_pubkeys r WHERE r.builder_pubkey = b.builder_pubkey) AS registered
FROM builder_bids b WHERE b.builder_pubkey IS NOT NULL GROUP BY b.builder_pubkey
