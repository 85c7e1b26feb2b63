WITH b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM relay_responses),
slots AS (SELECT unnest(range(lo, hi + 1)) AS slot FROM b)
SELECT slots.slot, r.url, r.url || '/relay/v1/data/bidtraces/builder_blocks_received?slot=' || CAST(slots.slot AS VARCHAR) AS request_url
FROM slots, relays r
