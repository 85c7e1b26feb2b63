SELECT slot, url, CAST(count(*) AS INTEGER) AS n_fetches,
       CAST(count(DISTINCT coalesce(body, chr(0) || 'null')) AS INTEGER) AS n_bodies,
       min(CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS INTEGER) END) AS min_entries, max(CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS INTEGER) END) AS max_entries,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM relay_responses GROUP BY slot, url HAVING count(*) > 1
