-- Final raw state after applying every batch in arrival order, in long form.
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
),
batch_fields AS (
    SELECT DISTINCT source, endpoint, batch_id, unnest(json_keys(obj)) AS field FROM r WHERE obj IS NOT NULL
),
writes AS (
    SELECT w.source, w.endpoint, w.id, f.field, w.batch_at, w.batch_id,
        json_extract(w.obj, '$."' || f.field || '"') AS j
    FROM winners w JOIN batch_fields f USING (source, endpoint, batch_id)
),
rendered AS (
    SELECT *,
        CASE WHEN j IS NULL OR json_type(j) = 'NULL' THEN NULL
             WHEN json_type(j) = 'VARCHAR' THEN json_extract_string(j, '$')
             ELSE CAST(j AS VARCHAR) END AS raw_value
    FROM writes
),
cleaned AS (
    SELECT *,
        CASE WHEN source <> 'swapi' OR field = 'url' OR raw_value IS NULL THEN raw_value
             WHEN json_type(j) = 'ARRAY' THEN to_json(list_transform(from_json(j, '["VARCHAR"]'), lambda x:
                 CASE WHEN regexp_matches(x, '^https?://') AND NOT suffix(x, '/') THEN regexp_extract(x, '[^/]*$') ELSE x END))::VARCHAR
             WHEN regexp_matches(raw_value, '^https?://') AND NOT suffix(raw_value, '/') THEN regexp_extract(raw_value, '[^/]*$')
             ELSE raw_value END AS value
    FROM rendered
)
SELECT source, endpoint, id, field, value
FROM cleaned
QUALIFY row_number() OVER (PARTITION BY source, endpoint, id, field ORDER BY batch_at DESC, batch_id DESC) = 1
  AND value IS NOT NULL
