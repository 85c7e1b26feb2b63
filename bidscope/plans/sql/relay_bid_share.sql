WITH a AS (SELECT url, count(*) AS n, count(DISTINCT block_hash) AS nb, count(DISTINCT builder_pubkey) AS nbu FROM builder_bids GROUP BY url),
t AS (SELECT count(*) AS total FROM builder_bids)
SELECT r.url, coalesce(a.n, 0) AS n_bids, coalesce(a.nb, 0) AS n_blocks, coalesce(a.nbu, 0) AS n_builders,
       coalesce(a.n, 0) / t.total AS share
FROM relays r LEFT JOIN a ON a.url = r.url, t
