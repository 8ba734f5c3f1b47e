-- Film to entity edges from the film's species array; repeats kept, dangling ids dropped.
WITH f AS (SELECT id AS film_id, CASE WHEN json_valid(species) THEN CASE WHEN json_type(species) = 'ARRAY' THEN from_json(species, '["VARCHAR"]') END END AS arr FROM swapi_films),
e AS (
    SELECT film_id, TRY_CAST(x AS BIGINT) AS species_id
    FROM f, unnest(f.arr) AS t(x)
    WHERE regexp_full_match(x, '[0-9]+')
)
SELECT film_id, species_id, md5(concat_ws('-', coalesce(CAST(film_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(species_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS pair_key
FROM e
WHERE species_id IN (SELECT id FROM swapi_species)
