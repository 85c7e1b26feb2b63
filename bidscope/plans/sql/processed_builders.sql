SELECT builder_pubkey, count(DISTINCT slot) AS n_slots,
       count(DISTINCT CASE WHEN url <> 'N/A' THEN slot END) AS n_real_slots
FROM best_bids
GROUP BY builder_pubkey
