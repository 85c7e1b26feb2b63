WITH b AS (SELECT slot, builder_pubkey AS k, max(value) AS v FROM builder_bids
           WHERE slot IS NOT NULL AND builder_pubkey IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT a.k, r.k, count(*), count(*) FILTER (a.v > r.v), count(*) FILTER (a.v = r.v), count(*) FILTER (a.v < r.v),
       sum(a.v - r.v)::DOUBLE / count(*) / 1e18
FROM b a JOIN b r ON a.slot = r.slot AND a.k < r.k GROUP BY ALL
