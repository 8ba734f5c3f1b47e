-- Saga people with both guarded height and mass.
SELECT * FROM (
    SELECT id AS people_id, name, CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS height, CASE WHEN regexp_full_match(mass, '[0-9]+') THEN TRY_CAST(mass AS BIGINT) END AS mass FROM swapi_people
) WHERE height IS NOT NULL AND mass IS NOT NULL
ORDER BY mass DESC, people_id
