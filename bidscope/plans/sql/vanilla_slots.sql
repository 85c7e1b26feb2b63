WITH b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM delivered_payloads),
slots AS (SELECT unnest(range(lo, hi + 1)) AS slot FROM b)
SELECT s.slot, (SELECT count(*) FROM builder_bids x WHERE x.slot = s.slot) AS n_bids,
       (SELECT count(DISTINCT builder_pubkey) FROM builder_bids x WHERE x.slot = s.slot) AS n_builders
FROM slots s WHERE NOT EXISTS (SELECT 1 FROM delivered_payloads d WHERE d.slot = s.slot)
