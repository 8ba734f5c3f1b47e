-- Landed copies of people with their homeworld as it was known in that batch.
WITH copies AS (
    SELECT endpoint, record_key, batch_at, batch_id, body FROM api_records
    WHERE source = 'swapi' AND record_key IS NOT NULL AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY endpoint, record_key, batch_at, batch_id ORDER BY page, position) = 1
), people AS (
    SELECT record_key AS people_key, batch_at, batch_id, body ->> '$.name' AS name, regexp_extract(body ->> '$.homeworld', '[^/]*$') AS planet_key
    FROM copies WHERE endpoint = 'people'
), found AS (
    SELECT p.people_key, p.batch_at, p.batch_id, arg_max(c.batch_id, (c.batch_at, c.batch_id)) AS planet_batch_id, arg_max(c.body, (c.batch_at, c.batch_id)) AS body
    FROM people p JOIN copies c ON c.endpoint = 'planets' AND c.record_key = p.planet_key AND (c.batch_at, c.batch_id) <= (p.batch_at, p.batch_id)
    GROUP BY ALL
)
SELECT people_key, batch_at, batch_id, name, planet_key, planet_batch_id, f.body ->> '$.name' AS planet_name, f.body ->> '$.population' AS planet_population
FROM people LEFT JOIN found f USING (people_key, batch_at, batch_id)
