-- Constant power scores per character and a text special-ability flag.
WITH chars AS (
    SELECT 'star_wars' AS universe, CAST(id AS VARCHAR) AS character_source_id, name AS character_name, 'false' AS has_special_abilities FROM swapi_people
    UNION ALL
    SELECT 'pokemon', CAST(id AS VARCHAR), name, 'true' FROM pokeapi_pokemon
    UNION ALL
    SELECT 'netrunner', code, title,
        CASE WHEN lower(trim(uniqueness)) IN ('true', 't', '1') THEN 'true' ELSE 'false' END
    FROM netrunner_cards WHERE code IS NOT NULL AND type_code = 'identity'
)
SELECT md5(concat_ws('-', coalesce(CAST(universe AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(character_source_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS character_key, universe, character_source_id, character_name,
    1 AS base_power, 1 AS mobility, 1 AS battle_experience, has_special_abilities,
    3 AS normalized_power_score, 'C-Tier' AS power_tier
FROM chars
