WITH b AS (SELECT slot, timestamp_ms, value, builder_pubkey FROM builder_bids
           WHERE slot IS NOT NULL AND timestamp_ms IS NOT NULL AND value IS NOT NULL AND builder_pubkey IS NOT NULL),
m AS (SELECT slot, timestamp_ms, max(value) AS value FROM b GROUP BY ALL),
r AS (SELECT *, max(value) OVER (PARTITION BY slot ORDER BY timestamp_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS led FROM m)
SELECT slot, timestamp_ms - (1689423733 + (slot - 6884807) * 12) * 1000,
       (SELECT min(b.builder_pubkey) FROM b WHERE b.slot = r.slot AND b.timestamp_ms = r.timestamp_ms AND b.value = r.value), value, value - led
FROM r WHERE led IS NULL OR value > led
