-- Film to craft edges recorded on either side, distinct, both ends existing.
WITH f AS (SELECT id AS film_id, CASE WHEN json_valid(vehicles) THEN CASE WHEN json_type(vehicles) = 'ARRAY' THEN from_json(vehicles, '["VARCHAR"]') END END AS arr FROM swapi_films),
c AS (SELECT id AS vehicle_id, CASE WHEN json_valid(films) THEN CASE WHEN json_type(films) = 'ARRAY' THEN from_json(films, '["VARCHAR"]') END END AS arr FROM swapi_vehicles),
e AS (
    SELECT film_id, TRY_CAST(x AS BIGINT) AS vehicle_id FROM f, unnest(f.arr) AS t(x) WHERE regexp_full_match(x, '[0-9]+')
    UNION
    SELECT TRY_CAST(x AS BIGINT) AS film_id, vehicle_id FROM c, unnest(c.arr) AS t(x) WHERE regexp_full_match(x, '[0-9]+')
)
SELECT film_id, vehicle_id, md5(concat_ws('-', coalesce(CAST(film_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(vehicle_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS pair_key
FROM e
WHERE film_id IN (SELECT id FROM swapi_films) AND vehicle_id IN (SELECT id FROM swapi_vehicles)
