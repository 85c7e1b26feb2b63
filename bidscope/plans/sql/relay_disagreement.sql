WITH r AS (
  SELECT slot, builder_pubkey, url, max(value) AS best FROM builder_bids
  WHERE slot IS NOT NULL AND builder_pubkey IS NOT NULL AND value IS NOT NULL
  GROUP BY slot, builder_pubkey, url
)
SELECT slot, builder_pubkey, CAST(count(*) AS INTEGER) AS n_relays, min(best) AS low_value, max(best) AS high_value,
       CAST(CAST(max(best) AS HUGEINT) - CAST(min(best) AS HUGEINT) AS DECIMAL(38,0)) AS spread
FROM r GROUP BY slot, builder_pubkey HAVING min(best) < max(best)
