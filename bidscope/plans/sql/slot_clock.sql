WITH t AS (SELECT DISTINCT "timestamp" AS ts FROM builder_bids WHERE "timestamp" IS NOT NULL),
c AS (SELECT ts, 6884807 + CAST(floor((epoch_us(ts) - 1689423733000000) / 12000000.0) AS BIGINT) AS clock_slot FROM t)
SELECT ts, clock_slot, make_timestamptz((1689423733 + (clock_slot + 1 - 6884807) * 12) * 1000000) AS next_slot_start,
       CAST(((1689423733 + (clock_slot + 1 - 6884807) * 12) * 1000000 - epoch_us(ts)) // 1000000 AS BIGINT) AS seconds_to_next
FROM c
