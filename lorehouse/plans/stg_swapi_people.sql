-- Staged saga people: digit-guarded height and mass, ISO timestamps.
SELECT
    id AS people_id,
    name,
    CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS height,
    CASE WHEN regexp_full_match(mass, '[0-9]+') THEN TRY_CAST(mass AS BIGINT) END AS mass,
    hair_color, skin_color, eye_color, birth_year, gender, homeworld,
    TRY_CAST(created AS TIMESTAMPTZ) AS created,
    TRY_CAST(edited AS TIMESTAMPTZ) AS edited
FROM swapi_people
