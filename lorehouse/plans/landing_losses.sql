-- Rows dropped at landing per source, endpoint and batch: unparsable bodies and NULL keys.
WITH r AS (SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS obj FROM api_records),
k AS (
    SELECT *, CASE WHEN obj IS NOT NULL THEN
        CASE source WHEN 'pokeapi' THEN json_extract_string(obj, '$.id') WHEN 'netrunner' THEN json_extract_string(obj, '$.code')
             ELSE record_key END END AS key
    FROM r
)
SELECT source, endpoint, batch_id, CAST(COUNT(*) AS BIGINT) AS rows,
    CAST(count_if(obj IS NULL) AS BIGINT) AS unparsable_bodies,
    CAST(count_if(obj IS NOT NULL AND key IS NULL) AS BIGINT) AS null_keys
FROM k GROUP BY source, endpoint, batch_id
