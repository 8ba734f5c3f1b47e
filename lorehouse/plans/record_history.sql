-- Versions of each landed record with their periods; values are compared field by field.
WITH usable AS (
    SELECT * FROM (SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS obj FROM api_records)
    WHERE obj IS NOT NULL AND record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, endpoint, record_key, batch_id ORDER BY page, position) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source, endpoint, record_key ORDER BY batch_at, batch_id) AS n FROM usable
), fields AS (
    SELECT source, endpoint, record_key, n, unnest(json_keys(obj)) AS field, obj FROM numbered
), filled AS (
    SELECT source, endpoint, record_key, n, field, json(json_extract(obj, '$."' || field || '"'))::VARCHAR AS value FROM fields
    WHERE json_type(json_extract(obj, '$."' || field || '"')) <> 'NULL'
), changes AS (
    SELECT coalesce(a.source, b.source) AS source, coalesce(a.endpoint, b.endpoint) AS endpoint, coalesce(a.record_key, b.record_key) AS record_key,
        coalesce(a.n, b.n + 1) AS n, coalesce(a.field, b.field) AS field
    FROM filled a FULL JOIN filled b ON a.source = b.source AND a.endpoint = b.endpoint AND a.record_key = b.record_key AND a.n = b.n + 1 AND a.field = b.field
    WHERE a.value IS DISTINCT FROM b.value
), opened AS (
    SELECT u.*, CASE WHEN u.n = 1 THEN [] ELSE c.changed END AS changed_fields
    FROM numbered u LEFT JOIN (SELECT source, endpoint, record_key, n, list(field ORDER BY field) AS changed FROM changes GROUP BY ALL) c
        USING (source, endpoint, record_key, n)
    WHERE u.n = 1 OR c.changed IS NOT NULL
)
SELECT source, endpoint, record_key, CAST(row_number() OVER w AS INTEGER) AS version, batch_id, batch_at AS valid_from,
    lead(batch_at) OVER w AS valid_to, lead(n) OVER w IS NULL AS is_current, CAST(changed_fields AS VARCHAR[]) AS changed_fields, body
FROM opened WINDOW w AS (PARTITION BY source, endpoint, record_key ORDER BY n)
