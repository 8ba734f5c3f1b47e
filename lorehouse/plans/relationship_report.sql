-- Links, orphans and malformed lists of every linking column.
WITH lists AS (
    SELECT 'swapi_species' AS child_table, 'people' AS child_column, 'swapi_people' AS parent_table, people AS held, '$' AS within FROM swapi_species
    UNION ALL
    SELECT 'swapi_films' AS child_table, 'characters' AS child_column, 'swapi_people' AS parent_table, characters AS held, '$' AS within FROM swapi_films
    UNION ALL
    SELECT 'swapi_films' AS child_table, 'planets' AS child_column, 'swapi_planets' AS parent_table, planets AS held, '$' AS within FROM swapi_films
    UNION ALL
    SELECT 'swapi_films' AS child_table, 'starships' AS child_column, 'swapi_starships' AS parent_table, starships AS held, '$' AS within FROM swapi_films
    UNION ALL
    SELECT 'swapi_films' AS child_table, 'vehicles' AS child_column, 'swapi_vehicles' AS parent_table, vehicles AS held, '$' AS within FROM swapi_films
    UNION ALL
    SELECT 'swapi_films' AS child_table, 'species' AS child_column, 'swapi_species' AS parent_table, species AS held, '$' AS within FROM swapi_films
    UNION ALL
    SELECT 'swapi_starships' AS child_table, 'pilots' AS child_column, 'swapi_people' AS parent_table, pilots AS held, '$' AS within FROM swapi_starships
    UNION ALL
    SELECT 'swapi_starships' AS child_table, 'films' AS child_column, 'swapi_films' AS parent_table, films AS held, '$' AS within FROM swapi_starships
    UNION ALL
    SELECT 'swapi_vehicles' AS child_table, 'pilots' AS child_column, 'swapi_people' AS parent_table, pilots AS held, '$' AS within FROM swapi_vehicles
    UNION ALL
    SELECT 'swapi_vehicles' AS child_table, 'films' AS child_column, 'swapi_films' AS parent_table, films AS held, '$' AS within FROM swapi_vehicles
    UNION ALL
    SELECT 'pokeapi_pokemon', 'abilities', 'pokeapi_abilities', abilities, '$.ability.name' FROM pokeapi_pokemon
    UNION ALL
    SELECT 'pokeapi_pokemon', 'moves', 'pokeapi_moves', moves, '$.move.name' FROM pokeapi_pokemon
    UNION ALL
    SELECT 'pokeapi_pokemon', 'types', 'pokeapi_types', types, '$.type.name' FROM pokeapi_pokemon
), parsed AS (
    SELECT *, CASE WHEN json_valid(held) THEN CASE WHEN json_type(held) = 'ARRAY' THEN held::JSON END END AS list FROM lists
), links AS (
    SELECT 'swapi_people' AS child_table, 'homeworld' AS child_column, 'swapi_planets' AS parent_table, homeworld AS key FROM swapi_people
    UNION ALL
    SELECT 'swapi_species', 'homeworld', 'swapi_planets', homeworld FROM swapi_species
    UNION ALL
    SELECT 'netrunner_cards', 'pack_code', 'netrunner_packs', pack_code FROM netrunner_cards
    UNION ALL
    SELECT 'netrunner_cards', 'faction_code', 'netrunner_factions', faction_code FROM netrunner_cards
    UNION ALL
    SELECT child_table, child_column, parent_table, CASE WHEN json_type(e.value) <> 'NULL' THEN coalesce(e.value ->> within, '') END FROM parsed, json_each(list) e
), known AS (
    SELECT 'swapi_films' AS parent_table, CAST(id AS VARCHAR) AS key FROM swapi_films
    UNION ALL
    SELECT 'swapi_people' AS parent_table, CAST(id AS VARCHAR) AS key FROM swapi_people
    UNION ALL
    SELECT 'swapi_planets' AS parent_table, CAST(id AS VARCHAR) AS key FROM swapi_planets
    UNION ALL
    SELECT 'swapi_species' AS parent_table, CAST(id AS VARCHAR) AS key FROM swapi_species
    UNION ALL
    SELECT 'swapi_starships' AS parent_table, CAST(id AS VARCHAR) AS key FROM swapi_starships
    UNION ALL
    SELECT 'swapi_vehicles' AS parent_table, CAST(id AS VARCHAR) AS key FROM swapi_vehicles
    UNION ALL
    SELECT 'netrunner_packs', code FROM netrunner_packs
    UNION ALL
    SELECT 'netrunner_factions', code FROM netrunner_factions
    UNION ALL
    SELECT 'pokeapi_abilities', name FROM pokeapi_abilities
    UNION ALL
    SELECT 'pokeapi_moves', name FROM pokeapi_moves
    UNION ALL
    SELECT 'pokeapi_types', name FROM pokeapi_types
), checked AS (
    SELECT child_table, child_column, count(*) AS links,
        count_if(CASE WHEN parent_table LIKE 'swapi%' THEN CAST(try_cast(key AS BIGINT) AS VARCHAR) ELSE key END IS NULL
            OR (parent_table, CASE WHEN parent_table LIKE 'swapi%' THEN CAST(try_cast(key AS BIGINT) AS VARCHAR) ELSE key END) NOT IN (SELECT (parent_table, key) FROM known WHERE key IS NOT NULL)) AS orphans
    FROM links WHERE key IS NOT NULL GROUP BY ALL
), broken AS (
    SELECT child_table, child_column, count_if(held IS NOT NULL AND list IS NULL AND trim(held) <> 'null') AS malformed FROM parsed GROUP BY ALL
), columns AS (SELECT DISTINCT child_table, child_column, parent_table FROM (SELECT child_table, child_column, parent_table FROM links UNION ALL SELECT child_table, child_column, parent_table FROM lists))
SELECT child_table, child_column, parent_table, coalesce(links, 0) AS links, CAST(coalesce(orphans, 0) AS BIGINT) AS orphans, CAST(coalesce(malformed, 0) AS BIGINT) AS malformed
FROM columns LEFT JOIN checked USING (child_table, child_column) LEFT JOIN broken USING (child_table, child_column)
