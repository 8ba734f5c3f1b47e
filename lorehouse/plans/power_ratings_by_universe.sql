-- Mean power score and special-ability counts per universe.
WITH chars AS (
    SELECT 'star_wars' AS universe, CAST(id AS VARCHAR) AS character_source_id, name AS character_name, 'false' AS has_special_abilities FROM swapi_people
    UNION ALL
    SELECT 'pokemon', CAST(id AS VARCHAR), name, 'true' FROM pokeapi_pokemon
    UNION ALL
    SELECT 'netrunner', code, title,
        CASE WHEN lower(trim(uniqueness)) IN ('true', 't', '1') THEN 'true' ELSE 'false' END
    FROM netrunner_cards WHERE code IS NOT NULL AND type_code = 'identity'
)
SELECT universe, CAST(AVG(3) AS DOUBLE) AS avg_power_score, COUNT(*) AS character_count,
    CAST(count_if(has_special_abilities = 'true') AS BIGINT) AS with_special_abilities,
    CAST(count_if(has_special_abilities = 'false') AS BIGINT) AS without_special_abilities
FROM chars GROUP BY universe
