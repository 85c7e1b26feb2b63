WITH s AS (SELECT builder_pubkey, slot, bool_or(url <> 'N/A') AS active FROM best_bids GROUP BY ALL),
counting AS (SELECT * FROM s WHERE slot IN (SELECT slot FROM best_bids WHERE url <> 'N/A')),
grouped AS (SELECT *, count(*) FILTER (active) OVER (PARTITION BY builder_pubkey ORDER BY slot) AS g FROM counting)
SELECT builder_pubkey, min(slot), max(slot), count(*),
       max(slot) < coalesce((SELECT max(slot) FROM s WHERE active AND s.builder_pubkey = grouped.builder_pubkey), -1)
FROM grouped WHERE NOT active GROUP BY builder_pubkey, g
