-- Saga appearance rows and the creature count.
SELECT 'Star Wars' AS universe, COUNT(*) AS character_count FROM (SELECT f.id AS film_id, TRY_CAST(x AS BIGINT) AS people_id
        FROM swapi_films f, unnest(CASE WHEN json_valid(f.characters) THEN CASE WHEN json_type(f.characters) = 'ARRAY' THEN from_json(f.characters, '["VARCHAR"]') END END) AS t(x)
        WHERE regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IN (SELECT id FROM swapi_people))
UNION ALL
SELECT 'Pokemon', COUNT(*) FROM pokeapi_pokemon
