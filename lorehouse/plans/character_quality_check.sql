-- Saga people failing a basic rule, with the first failed rule.
WITH p AS (SELECT id, name, CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS height, CASE WHEN regexp_full_match(mass, '[0-9]+') THEN TRY_CAST(mass AS BIGINT) END AS mass FROM swapi_people),
r AS (
    SELECT id,
        CASE WHEN name IS NULL THEN 1 WHEN height IS NULL THEN 2 WHEN trim(name) = '' THEN 3
             WHEN mass IS NOT NULL AND mass <= 0 THEN 4 WHEN height IS NOT NULL AND height <= 0 THEN 5 END AS failed_rule
    FROM p
)
SELECT id, failed_rule,
    CASE failed_rule WHEN 1 THEN 'Missing name' WHEN 2 THEN 'Missing height' WHEN 3 THEN 'Empty name'
        WHEN 4 THEN 'Invalid mass' WHEN 5 THEN 'Invalid height' END AS validation_status
FROM r WHERE failed_rule IS NOT NULL
