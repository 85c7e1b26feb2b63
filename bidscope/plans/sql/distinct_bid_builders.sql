SELECT builder_pubkey, count(*) AS n_bids
FROM builder_bids
WHERE builder_pubkey IS NOT NULL
GROUP BY builder_pubkey
