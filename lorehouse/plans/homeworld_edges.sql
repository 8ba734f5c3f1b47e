-- Person to homeworld planet through the text id.
WITH p AS (SELECT id AS people_id, TRY_CAST(homeworld AS BIGINT) AS planet_id FROM swapi_people)
SELECT people_id, planet_id, md5(concat_ws('-', coalesce(CAST(people_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(planet_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS pair_key
FROM p
WHERE planet_id IN (SELECT id FROM swapi_planets)
