-- Planets with terrain and water flags (NULL terrain gives NULL flags).
WITH p AS (
    SELECT id AS planet_id, name, climate, gravity, terrain, CASE WHEN regexp_full_match(surface_water, '[0-9]+') THEN TRY_CAST(surface_water AS BIGINT) END AS surface_water,
        CASE WHEN regexp_full_match(rotation_period, '[0-9]+') THEN TRY_CAST(rotation_period AS BIGINT) END AS rotation_period, CASE WHEN regexp_full_match(orbital_period, '[0-9]+') THEN TRY_CAST(orbital_period AS BIGINT) END AS orbital_period,
        CASE WHEN regexp_full_match(diameter, '[0-9]+') THEN TRY_CAST(diameter AS BIGINT) END AS diameter, CASE WHEN regexp_full_match(population, '[0-9]+') THEN TRY_CAST(population AS BIGINT) END AS population,
        TRY_CAST(created AS TIMESTAMPTZ) AS created, TRY_CAST(edited AS TIMESTAMPTZ) AS updated_at
    FROM swapi_planets
)
SELECT planet_id, name, climate, gravity, terrain, surface_water, rotation_period, orbital_period, diameter, population,
    terrain LIKE '%temperate%' AS is_temperate,
    terrain LIKE '%forest%' OR terrain LIKE '%jungle%' OR terrain LIKE '%grassland%' AS has_vegetation,
    terrain LIKE '%ocean%' OR terrain LIKE '%lake%' OR surface_water = 100 AS is_water_world,
    terrain LIKE '%desert%' AS is_desert_world,
    terrain LIKE '%forest%' AS is_forest_world,
    terrain LIKE '%ice%' AS is_ice_world,
    created, updated_at
FROM p
