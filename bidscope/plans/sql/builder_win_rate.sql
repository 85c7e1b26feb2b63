WITH a AS (SELECT builder_pubkey, count(DISTINCT slot) AS n FROM builder_bids WHERE builder_pubkey IS NOT NULL GROUP BY 1),
d AS (SELECT builder_pubkey, count(DISTINCT slot) AS n FROM delivered_payloads WHERE builder_pubkey IS NOT NULL GROUP BY 1)
SELECT coalesce(a.builder_pubkey, d.builder_pubkey) AS builder_pubkey, coalesce(a.n, 0) AS n_slots_bid, coalesce(d.n, 0) AS n_won,
       CASE WHEN coalesce(a.n, 0) > 0 THEN coalesce(d.n, 0) / a.n END AS win_rate
FROM a FULL OUTER JOIN d ON a.builder_pubkey = d.builder_pubkey
