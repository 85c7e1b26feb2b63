WITH b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM relay_responses),
slots AS (SELECT unnest(range(lo, hi + 1)) AS slot FROM b),
ok AS (SELECT DISTINCT slot, url FROM relay_responses
       WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY')
SELECT slots.slot, r.url, r.url || '/relay/v1/data/bidtraces/builder_blocks_received?slot=' || CAST(slots.slot AS VARCHAR) AS request_url
FROM slots, relays r
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.slot = slots.slot AND ok.url = r.url)
