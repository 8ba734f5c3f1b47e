-- Residents per planet by each person's newest landed record.
WITH copies AS (
    SELECT record_key, body, row_number() OVER (
        PARTITION BY record_key ORDER BY batch_at DESC, batch_id DESC, page, position) AS nth
    FROM api_records
    WHERE source = 'swapi' AND endpoint = 'people' AND record_key IS NOT NULL
      AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
), homes AS (
    SELECT TRY_CAST(nullif(regexp_extract(json_extract_string(body, '$.homeworld'), '/([0-9]+)$', 1), '') AS BIGINT) AS planet_id
    FROM copies
    WHERE nth = 1
)
SELECT planet_id, count(*) AS residents
FROM homes
WHERE planet_id IS NOT NULL
GROUP BY planet_id
