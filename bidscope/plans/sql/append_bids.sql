SELECT slot, parent_hash, block_hash, builder_pubkey, proposer_fee_recipient, gas_limit, gas_used,
       value, block_number, num_tx, "timestamp", timestamp_ms, url FROM builder_bids
UNION ALL
SELECT * FROM (WITH ok AS (
  SELECT slot AS req, url, fetched_at, body FROM relay_responses
  WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
el AS (
  SELECT req, url, fetched_at, pos AS position, json_extract(body, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM ok)
),
o AS (
  SELECT req, url, fetched_at, position,
         json_extract_string(e, '$.slot') AS f_slot,
         json_extract_string(e, '$.parent_hash') AS parent_hash,
         json_extract_string(e, '$.block_hash') AS block_hash,
         json_extract_string(e, '$.builder_pubkey') AS builder_pubkey,
         json_extract_string(e, '$.proposer_fee_recipient') AS proposer_fee_recipient,
         json_extract_string(e, '$.gas_limit') AS gas_limit,
         json_extract_string(e, '$.gas_used') AS gas_used,
         json_extract_string(e, '$.value') AS value,
         json_extract_string(e, '$.block_number') AS block_number,
         json_extract_string(e, '$.num_tx') AS num_tx,
         json_extract_string(e, '$.timestamp') AS ts,
         json_extract_string(e, '$.timestamp_ms') AS timestamp_ms
  FROM el WHERE json_type(e) = 'OBJECT'
),
v AS (
  SELECT *,
    CASE
      WHEN f_slot IS NULL OR NOT regexp_full_match(f_slot, '-?[0-9]+') OR TRY_CAST(f_slot AS BIGINT) IS NULL
           OR TRY_CAST(f_slot AS BIGINT) <> req THEN 'slot_mismatch'
      WHEN builder_pubkey IS NULL OR length(builder_pubkey) = 0 THEN 'missing_builder'
      WHEN value IS NULL OR NOT regexp_full_match(value, '[0-9]{1,37}') THEN 'bad_value'
      WHEN ts IS NULL OR NOT regexp_full_match(ts, '-?[0-9]+') OR TRY_CAST(ts AS BIGINT) IS NULL THEN 'bad_timestamp'
      WHEN (gas_limit IS NOT NULL AND (NOT regexp_full_match(gas_limit, '-?[0-9]+') OR TRY_CAST(gas_limit AS BIGINT) IS NULL))
        OR (gas_used IS NOT NULL AND (NOT regexp_full_match(gas_used, '-?[0-9]+') OR TRY_CAST(gas_used AS BIGINT) IS NULL))
        OR (block_number IS NOT NULL AND (NOT regexp_full_match(block_number, '-?[0-9]+') OR TRY_CAST(block_number AS BIGINT) IS NULL))
        OR (num_tx IS NOT NULL AND (NOT regexp_full_match(num_tx, '-?[0-9]+') OR TRY_CAST(num_tx AS BIGINT) IS NULL))
        OR (timestamp_ms IS NOT NULL AND (NOT regexp_full_match(timestamp_ms, '-?[0-9]+') OR TRY_CAST(timestamp_ms AS BIGINT) IS NULL))
        THEN 'bad_number'
    END AS reason
  FROM o
)
SELECT CAST(f_slot AS BIGINT) AS slot, parent_hash, block_hash, builder_pubkey, proposer_fee_recipient,
       CAST(gas_limit AS BIGINT) AS gas_limit, CAST(gas_used AS BIGINT) AS gas_used,
       CAST(value AS DECIMAL(38,0)) AS value, CAST(block_number AS BIGINT) AS block_number,
       CAST(num_tx AS BIGINT) AS num_tx, make_timestamptz(CAST(ts AS BIGINT) * 1000000) AS timestamp,
       CAST(timestamp_ms AS BIGINT) AS timestamp_ms, url
FROM v WHERE reason IS NULL)
