WITH b AS (SELECT * FROM builder_bids WHERE slot IS NOT NULL AND proposer_fee_recipient IS NOT NULL),
n AS (SELECT proposer_fee_recipient, count(DISTINCT slot) AS n_slots FROM b GROUP BY 1)
SELECT b.proposer_fee_recipient, url, n.n_slots, count(DISTINCT slot) AS relay_slots, count(DISTINCT slot) / n.n_slots AS share
FROM b JOIN n ON n.proposer_fee_recipient = b.proposer_fee_recipient GROUP BY b.proposer_fee_recipient, url, n.n_slots
