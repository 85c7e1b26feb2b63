WITH c AS (SELECT slot, url, max(CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0 THEN 2
            WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN 1 ELSE 0 END) AS st FROM relay_responses GROUP BY slot, url),
s AS (SELECT slot, count(*) FILTER (WHERE st = 2) AS n FROM c GROUP BY slot)
SELECT c.slot, c.url, CASE WHEN st = 1 THEN 'empty' ELSE 'failed' END AS state, CAST(s.n AS INTEGER) AS n_serving
FROM c JOIN s ON c.slot = s.slot WHERE c.st < 2 AND s.n > 0
