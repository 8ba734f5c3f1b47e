-- When each field of the landed documents came and went, and which JSON types it held.
WITH bodies AS (
    SELECT row_number() OVER () AS n, source, endpoint, batch_at, batch_id, body FROM api_records
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), members AS (
    SELECT n, source, endpoint, batch_at, batch_id, field, CASE json_type(json_extract(body, '$."' || field || '"'))
        WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS type
    FROM (SELECT *, unnest(json_keys(body)) AS field FROM bodies)
), batches AS (
    SELECT source, endpoint, batch_at, batch_id, count(*) AS total FROM bodies GROUP BY ALL
), held AS (
    SELECT source, endpoint, batch_at, batch_id, field, count(DISTINCT n) AS holding FROM members GROUP BY ALL
), types AS (
    SELECT source, endpoint, field, coalesce(list(DISTINCT type ORDER BY type) FILTER (type IS NOT NULL), []) AS json_types FROM members GROUP BY ALL
)
SELECT h.source, h.endpoint, h.field, arg_min(h.batch_id, (h.batch_at, h.batch_id)) AS first_batch_id, arg_max(h.batch_id, (h.batch_at, h.batch_id)) AS last_batch_id,
    count_if(holding = total)::BIGINT AS full_batches, count_if(holding < total)::BIGINT AS partial_batches,
    (SELECT count(*) FROM batches a WHERE a.source = h.source AND a.endpoint = h.endpoint) - count(*) AS missing_batches, any_value(t.json_types) AS json_types
FROM held h JOIN batches b ON b.source = h.source AND b.endpoint = h.endpoint AND b.batch_at = h.batch_at AND b.batch_id = h.batch_id
    JOIN types t ON t.source = h.source AND t.endpoint = h.endpoint AND t.field = h.field
GROUP BY h.source, h.endpoint, h.field
