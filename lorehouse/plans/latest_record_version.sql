-- Newest landed copy of each keyed record.
SELECT source, endpoint, record_key, batch_id, fetched_at, body
FROM api_records
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source, endpoint, record_key ORDER BY batch_at DESC, batch_id DESC, page DESC, position DESC
) = 1
