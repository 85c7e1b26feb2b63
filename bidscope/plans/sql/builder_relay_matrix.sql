SELECT builder_pubkey, url, count(*) AS n_bids, count(DISTINCT slot) AS n_slots, max(value) AS max_value
FROM builder_bids WHERE builder_pubkey IS NOT NULL GROUP BY builder_pubkey, url
