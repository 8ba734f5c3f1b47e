-- Per batch and endpoint: rows, distinct keys, repeated rows, bad bodies and late rows.
WITH d AS (
    SELECT batch_id, source, endpoint, COUNT(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM api_records) GROUP BY batch_id, source, endpoint
)
SELECT a.batch_id, a.source, a.endpoint,
    COUNT(*) AS rows,
    COUNT(DISTINCT a.record_key) AS distinct_keys,
    COUNT(*) - any_value(d.distinct_rows) AS duplicate_rows,
    CAST(count_if((CASE WHEN json_valid(a.body) THEN CASE WHEN json_type(a.body) = 'OBJECT' THEN a.body END END) IS NULL) AS BIGINT) AS bad_bodies,
    CAST(count_if(a.fetched_at < a.batch_at) AS BIGINT) AS late_rows
FROM api_records a JOIN d USING (batch_id, source, endpoint)
GROUP BY a.batch_id, a.source, a.endpoint
