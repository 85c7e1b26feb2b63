WITH c AS (SELECT slot, url, max(CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0 THEN 2
            WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN 1 ELSE 0 END) AS st FROM relay_responses GROUP BY slot, url)
SELECT slot, CAST(count(*) FILTER (WHERE st = 2) AS INTEGER) AS n_serving,
       CAST(count(*) FILTER (WHERE st = 1) AS INTEGER) AS n_empty,
       CAST(count(*) FILTER (WHERE st = 0) AS INTEGER) AS n_failed
FROM c GROUP BY slot
