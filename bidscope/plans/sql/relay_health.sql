WITH a AS (
  SELECT url, count(*) AS n_requests,
         count(*) FILTER (WHERE CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0 THEN 2
            WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN 1 ELSE 0 END = 2) AS n_serving,
         count(*) FILTER (WHERE CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0 THEN 2
            WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN 1 ELSE 0 END = 1) AS n_empty,
         count(*) FILTER (WHERE CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0 THEN 2
            WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN 1 ELSE 0 END = 0) AS n_failed,
         sum(CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS INTEGER) END) AS n_entries
  FROM relay_responses GROUP BY url)
SELECT r.url, coalesce(n_requests, 0) AS n_requests, coalesce(n_serving, 0) AS n_serving,
       coalesce(n_empty, 0) AS n_empty, coalesce(n_failed, 0) AS n_failed, CAST(coalesce(n_entries, 0) AS BIGINT) AS n_entries
FROM relays r LEFT JOIN a ON a.url = r.url
