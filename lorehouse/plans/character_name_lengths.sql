-- Name-length histogram per universe.
WITH dim_characters AS (
    SELECT md5(concat_ws('-', coalesce(CAST(universe AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(character_source_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS character_key, universe, character_source_id, character_name
    FROM (
        SELECT 'star_wars' AS universe, CAST(id AS VARCHAR) AS character_source_id, name AS character_name FROM swapi_people
        UNION ALL
        SELECT 'pokemon', CAST(id AS VARCHAR), name FROM pokeapi_pokemon
        UNION ALL
        SELECT 'netrunner', code, title FROM netrunner_cards WHERE code IS NOT NULL AND type_code = 'identity'
    )
)
SELECT universe, CAST(length(character_name) AS INTEGER) AS name_length, COUNT(*) AS character_count
FROM dim_characters GROUP BY universe, length(character_name)
