-- Gaps in the numeric ids that each endpoint has delivered.
WITH r AS (SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS obj FROM api_records),
keyed AS (
    SELECT source, endpoint, CASE source WHEN 'pokeapi' THEN json_extract_string(obj, '$.id') WHEN 'netrunner' THEN json_extract_string(obj, '$.code') ELSE record_key END AS key
    FROM r WHERE obj IS NOT NULL
), ids AS (
    SELECT DISTINCT source, endpoint, try_cast(key AS BIGINT) AS id FROM keyed WHERE regexp_full_match(key, '[0-9]+') AND try_cast(key AS BIGINT) IS NOT NULL
), near AS (
    SELECT *, lag(id) OVER (PARTITION BY source, endpoint ORDER BY id) AS before FROM ids
)
SELECT source, endpoint, before + 1 AS first_id, id - 1 AS last_id, id - before - 1 AS missing FROM near WHERE id > before + 1
