WITH w AS (SELECT DISTINCT slot, block_hash FROM delivered_payloads),
f AS (SELECT w.slot, w.block_hash, (SELECT min(timestamp_ms) FROM builder_bids b WHERE b.block_hash = w.block_hash) AS seen FROM w)
SELECT slot, block_hash, seen - ((1689423733 + (slot - 6884807) * 12) * 1000) AS first_seen_ms,
       CASE WHEN seen IS NULL THEN 0 ELSE (SELECT count(*) FROM builder_bids b WHERE b.slot = f.slot AND b.timestamp_ms > f.seen) END AS later_bids
FROM f
