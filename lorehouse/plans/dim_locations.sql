-- Saga planets plus six literal places, measures as text.
WITH locations AS (
    SELECT md5(concat_ws('-', coalesce(CAST(universe AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(source_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS location_key, * FROM (
        SELECT 'sw_' || CAST(id AS VARCHAR) AS source_id, 'star_wars' AS universe, name AS location_name, 'Planet' AS location_type,
            CAST(CASE WHEN regexp_full_match(diameter, '[0-9]+') THEN TRY_CAST(diameter AS BIGINT) END AS VARCHAR) AS diameter, CAST(CASE WHEN regexp_full_match(rotation_period, '[0-9]+') THEN TRY_CAST(rotation_period AS BIGINT) END AS VARCHAR) AS rotation_period,
            CAST(CASE WHEN regexp_full_match(orbital_period, '[0-9]+') THEN TRY_CAST(orbital_period AS BIGINT) END AS VARCHAR) AS orbital_period, gravity, CAST(CASE WHEN regexp_full_match(population, '[0-9]+') THEN TRY_CAST(population AS BIGINT) END AS VARCHAR) AS population,
            climate, terrain, CAST(CASE WHEN regexp_full_match(surface_water, '[0-9]+') THEN TRY_CAST(surface_water AS BIGINT) END AS VARCHAR) AS surface_water
        FROM swapi_planets
        UNION ALL
        SELECT * FROM (VALUES
            ('pkm_1', 'pokemon', 'Kanto', 'Region', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL),
            ('pkm_2', 'pokemon', 'Johto', 'Region', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL),
            ('pkm_3', 'pokemon', 'Hoenn', 'Region', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL),
            ('pkm_4', 'pokemon', 'Sinnoh', 'Region', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL),
            ('nr_1001', 'netrunner', 'New Angeles', 'Megacity', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL),
            ('nr_1002', 'netrunner', 'The Moon', 'Colony', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL)
        ) AS v(source_id, universe, location_name, location_type, diameter, rotation_period, orbital_period, gravity,
               population, climate, terrain, surface_water)
    )
)
SELECT * FROM locations
