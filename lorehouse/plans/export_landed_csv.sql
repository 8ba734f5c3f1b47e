-- Distinct usable ids per dataset and batch, as written to CSV.
WITH r AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS obj FROM api_records
),
keyed AS (
    SELECT *,
        CASE WHEN obj IS NOT NULL THEN
            CASE source WHEN 'pokeapi' THEN json_extract_string(obj, '$.id')
                        WHEN 'netrunner' THEN json_extract_string(obj, '$.code')
                        ELSE record_key END
        END AS key
    FROM r
),
usable AS (SELECT * FROM keyed WHERE obj IS NOT NULL AND key IS NOT NULL),
id_rule AS (
    SELECT source, endpoint, bool_and(regexp_full_match(key, '[0-9]+')) AS numeric_keys FROM usable GROUP BY source, endpoint
),
ided AS (
    SELECT u.*,
        CASE WHEN numeric_keys THEN TRY_CAST(key AS BIGINT)
             ELSE CAST(('0x' || substr(md5(key), 1, 15))::BIGINT % 1000000000 AS BIGINT) END AS id
    FROM usable u JOIN id_rule USING (source, endpoint)
),
winners AS (
    SELECT * FROM ided
    QUALIFY row_number() OVER (PARTITION BY source, endpoint, batch_id, id ORDER BY page, position) = 1
)
SELECT source, endpoint, batch_id, COUNT(DISTINCT id) AS records
FROM ided GROUP BY source, endpoint, batch_id
