-- People linked to species by species.people plus four seeded pairs.
WITH s AS (SELECT id AS species_id, CASE WHEN json_valid(people) THEN CASE WHEN json_type(people) = 'ARRAY' THEN from_json(people, '["VARCHAR"]') END END AS arr FROM swapi_species),
e AS (
    SELECT TRY_CAST(x AS BIGINT) AS people_id, species_id FROM s, unnest(s.arr) AS t(x) WHERE regexp_full_match(x, '[0-9]+')
    UNION
    SELECT * FROM (VALUES (1::BIGINT, 1::BIGINT), (2, 2), (3, 2), (4, 1)) AS v(people_id, species_id)
)
SELECT people_id, species_id, md5(concat_ws('-', coalesce(CAST(people_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(species_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS pair_key
FROM e
WHERE people_id IN (SELECT id FROM swapi_people) AND species_id IN (SELECT id FROM swapi_species)
