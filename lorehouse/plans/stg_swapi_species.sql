-- Staged species: digit-guarded height and lifespan.
SELECT
    id AS species_id, name, classification, designation,
    CASE WHEN regexp_full_match(average_height, '[0-9]+') THEN TRY_CAST(average_height AS BIGINT) END AS average_height,
    CASE WHEN regexp_full_match(average_lifespan, '[0-9]+') THEN TRY_CAST(average_lifespan AS BIGINT) END AS average_lifespan,
    language, homeworld, people
FROM swapi_species
