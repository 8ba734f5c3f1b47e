-- Staged creatures: digit-guarded measures, numeric bmi, JSON passed through.
SELECT
    id AS pokemon_id, name AS pokemon_name,
    CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS height,
    CASE WHEN regexp_full_match(weight, '[0-9]+') THEN TRY_CAST(weight AS BIGINT) END AS weight,
    CASE WHEN regexp_full_match(base_experience, '[0-9]+') THEN TRY_CAST(base_experience AS BIGINT) END AS base_experience,
    CASE WHEN regexp_full_match("order", '[0-9]+') THEN TRY_CAST("order" AS BIGINT) END AS pokemon_order,
    CASE WHEN regexp_full_match(bmi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(bmi AS DECIMAL(24,6)) END AS bmi,
    abilities, moves, stats, types, species
FROM pokeapi_pokemon
