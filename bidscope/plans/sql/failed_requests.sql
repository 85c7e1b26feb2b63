SELECT slot, url, fetched_at, status_code,
       CASE WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code <> 200 THEN 'http_error'
            ELSE 'bad_body' END AS kind
FROM relay_responses
WHERE status_code IS NULL OR status_code <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
