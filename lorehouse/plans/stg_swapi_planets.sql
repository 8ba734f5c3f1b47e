-- Staged planets: digit-guarded measures; edited becomes updated_at.
SELECT
    id AS planet_id,
    name,
    CASE WHEN regexp_full_match(rotation_period, '[0-9]+') THEN TRY_CAST(rotation_period AS BIGINT) END AS rotation_period,
    CASE WHEN regexp_full_match(orbital_period, '[0-9]+') THEN TRY_CAST(orbital_period AS BIGINT) END AS orbital_period,
    CASE WHEN regexp_full_match(diameter, '[0-9]+') THEN TRY_CAST(diameter AS BIGINT) END AS diameter,
    climate, gravity, terrain,
    CASE WHEN regexp_full_match(surface_water, '[0-9]+') THEN TRY_CAST(surface_water AS BIGINT) END AS surface_water,
    CASE WHEN regexp_full_match(population, '[0-9]+') THEN TRY_CAST(population AS BIGINT) END AS population,
    TRY_CAST(created AS TIMESTAMPTZ) AS created,
    TRY_CAST(edited AS TIMESTAMPTZ) AS updated_at
FROM swapi_planets
