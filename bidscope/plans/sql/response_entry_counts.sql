SELECT slot, url, fetched_at, CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS INTEGER) END AS n_entries FROM relay_responses
