-- Every declared data test over staging and marts: failures, severity and status per check.
WITH people AS (SELECT id AS people_id, name, CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS height FROM swapi_people),
films AS (
    SELECT id AS film_id, title, CASE WHEN regexp_full_match(episode_id, '[0-9]+') THEN TRY_CAST(episode_id AS INTEGER) END AS episode_id,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(release_date AS DATE) END AS release_date
    FROM swapi_films
),
creatures AS (SELECT id AS pokemon_id, name AS pokemon_name, CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS height, CASE WHEN regexp_full_match(weight, '[0-9]+') THEN TRY_CAST(weight AS BIGINT) END AS weight FROM pokeapi_pokemon),
moves AS (
    SELECT id AS move_id, name AS move_name, CASE WHEN regexp_full_match(accuracy, '[0-9]+') THEN TRY_CAST(accuracy AS BIGINT) END AS accuracy, CASE WHEN regexp_full_match(effect_chance, '[0-9]+') THEN TRY_CAST(effect_chance AS BIGINT) END AS effect_chance,
        CASE WHEN regexp_full_match(pp, '[0-9]+') THEN TRY_CAST(pp AS BIGINT) END AS pp, CASE WHEN regexp_full_match(priority, '[0-9]+') THEN TRY_CAST(priority AS BIGINT) END AS priority, CASE WHEN regexp_full_match(power, '[0-9]+') THEN TRY_CAST(power AS BIGINT) END AS power
    FROM pokeapi_moves
),
cards AS (
    SELECT id AS card_id, title AS card_name, type_code, faction_code, side_code,
        CASE WHEN regexp_full_match(agenda_points, '[0-9]+') THEN TRY_CAST(agenda_points AS BIGINT) END AS agenda_points, CASE WHEN regexp_full_match(strength, '[0-9]+') THEN TRY_CAST(strength AS BIGINT) END AS strength, CASE WHEN regexp_full_match(cost, '[0-9]+') THEN TRY_CAST(cost AS BIGINT) END AS cost, CASE WHEN regexp_full_match(advancement_cost, '[0-9]+') THEN TRY_CAST(advancement_cost AS BIGINT) END AS advancement_cost
    FROM netrunner_cards WHERE code IS NOT NULL
),
dim_characters AS (
    SELECT md5(concat_ws('-', coalesce(CAST(universe AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(character_source_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS character_key, universe, character_source_id, character_name
    FROM (
        SELECT 'star_wars' AS universe, CAST(id AS VARCHAR) AS character_source_id, name AS character_name FROM swapi_people
        UNION ALL
        SELECT 'pokemon', CAST(id AS VARCHAR), name FROM pokeapi_pokemon
        UNION ALL
        SELECT 'netrunner', code, title FROM netrunner_cards WHERE code IS NOT NULL AND type_code = 'identity'
    )
),
obt AS (
    SELECT *,
        CASE WHEN height_cm > 200 THEN 'Tall' WHEN height_cm BETWEEN 100 AND 200 THEN 'Medium'
             WHEN height_cm < 100 THEN 'Short' ELSE 'Unknown' END AS height_category,
        CASE WHEN weight_kg > 100 THEN 'Heavy' WHEN weight_kg BETWEEN 50 AND 100 THEN 'Medium'
             WHEN weight_kg < 50 THEN 'Light' ELSE 'Unknown' END AS weight_category
    FROM (
        SELECT 'Star Wars' AS universe, id AS entity_id, name AS entity_name,
            CAST(CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS DECIMAL(24,6)) AS height_cm,
            CAST(CASE WHEN regexp_full_match(mass, '[0-9]+') THEN TRY_CAST(mass AS BIGINT) END AS DECIMAL(24,6)) AS weight_kg
        FROM swapi_people
        UNION ALL
        SELECT 'Pokemon', id, name,
            CAST(CAST(CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS DECIMAL(24,6)) * 10 AS DECIMAL(24,6)),
            CAST(CAST(CASE WHEN regexp_full_match(weight, '[0-9]+') THEN TRY_CAST(weight AS BIGINT) END AS DECIMAL(24,6)) * 0.1 AS DECIMAL(24,6))
        FROM pokeapi_pokemon
    )
),
quality AS (WITH p AS (SELECT id, name, CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS height, CASE WHEN regexp_full_match(mass, '[0-9]+') THEN TRY_CAST(mass AS BIGINT) END AS mass FROM swapi_people),
r AS (
    SELECT id,
        CASE WHEN name IS NULL THEN 1 WHEN height IS NULL THEN 2 WHEN trim(name) = '' THEN 3
             WHEN mass IS NOT NULL AND mass <= 0 THEN 4 WHEN height IS NOT NULL AND height <= 0 THEN 5 END AS failed_rule
    FROM p
)
SELECT id, failed_rule,
    CASE failed_rule WHEN 1 THEN 'Missing name' WHEN 2 THEN 'Missing height' WHEN 3 THEN 'Empty name'
        WHEN 4 THEN 'Invalid mass' WHEN 5 THEN 'Invalid height' END AS validation_status
FROM r WHERE failed_rule IS NOT NULL),
freshness AS (WITH d AS (
    SELECT max(CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(release_date AS DATE) END) AS latest_release_date
    FROM swapi_films
)
SELECT latest_release_date, CAST(current_date - INTERVAL 10 YEAR AS DATE) AS comparison_date,
    CASE WHEN latest_release_date >= CAST(current_date - INTERVAL 10 YEAR AS DATE) THEN 'pass' ELSE 'warn' END AS status
FROM d),
checks AS (
    SELECT 'stg_swapi_people' AS model_name, 'not_null_people_id' AS check_name, 'error' AS severity, CAST(count_if(coalesce(people_id IS NULL, false)) AS BIGINT) AS failures FROM people
    UNION ALL
    SELECT 'stg_swapi_people' AS model_name, 'not_null_name' AS check_name, 'error' AS severity, CAST(count_if(coalesce(name IS NULL, false)) AS BIGINT) AS failures FROM people
    UNION ALL
    SELECT 'stg_swapi_people' AS model_name, 'height_not_negative' AS check_name, 'error' AS severity, CAST(count_if(coalesce(height < 0, false)) AS BIGINT) AS failures FROM people
    UNION ALL
    SELECT 'stg_swapi_people', 'unique_people_people_id', 'error', CAST(COUNT(*) AS BIGINT) FROM (SELECT people_id FROM people WHERE people_id IS NOT NULL GROUP BY people_id HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'stg_swapi_films' AS model_name, 'not_null_film_id' AS check_name, 'error' AS severity, CAST(count_if(coalesce(film_id IS NULL, false)) AS BIGINT) AS failures FROM films
    UNION ALL
    SELECT 'stg_swapi_films' AS model_name, 'not_null_title' AS check_name, 'error' AS severity, CAST(count_if(coalesce(title IS NULL, false)) AS BIGINT) AS failures FROM films
    UNION ALL
    SELECT 'stg_swapi_films' AS model_name, 'not_null_episode_id' AS check_name, 'error' AS severity, CAST(count_if(coalesce(episode_id IS NULL, false)) AS BIGINT) AS failures FROM films
    UNION ALL
    SELECT 'stg_swapi_films' AS model_name, 'episode_id_in_range' AS check_name, 'error' AS severity, CAST(count_if(coalesce(episode_id < 1 OR episode_id > 9, false)) AS BIGINT) AS failures FROM films
    UNION ALL
    SELECT 'stg_swapi_films' AS model_name, 'not_null_release_date' AS check_name, 'error' AS severity, CAST(count_if(coalesce(release_date IS NULL, false)) AS BIGINT) AS failures FROM films
    UNION ALL
    SELECT 'stg_swapi_films', 'unique_films_film_id', 'error', CAST(COUNT(*) AS BIGINT) FROM (SELECT film_id FROM films WHERE film_id IS NOT NULL GROUP BY film_id HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'stg_pokeapi_pokemon' AS model_name, 'not_null_pokemon_id' AS check_name, 'error' AS severity, CAST(count_if(coalesce(pokemon_id IS NULL, false)) AS BIGINT) AS failures FROM creatures
    UNION ALL
    SELECT 'stg_pokeapi_pokemon' AS model_name, 'not_null_pokemon_name' AS check_name, 'error' AS severity, CAST(count_if(coalesce(pokemon_name IS NULL, false)) AS BIGINT) AS failures FROM creatures
    UNION ALL
    SELECT 'stg_pokeapi_pokemon' AS model_name, 'height_positive' AS check_name, 'warn' AS severity, CAST(count_if(coalesce(height <= 0, false)) AS BIGINT) AS failures FROM creatures
    UNION ALL
    SELECT 'stg_pokeapi_pokemon' AS model_name, 'weight_positive' AS check_name, 'warn' AS severity, CAST(count_if(coalesce(weight <= 0, false)) AS BIGINT) AS failures FROM creatures
    UNION ALL
    SELECT 'stg_pokeapi_pokemon', 'unique_pokemon_pokemon_id', 'error', CAST(COUNT(*) AS BIGINT) FROM (SELECT pokemon_id FROM creatures WHERE pokemon_id IS NOT NULL GROUP BY pokemon_id HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'stg_pokeapi_moves' AS model_name, 'not_null_move_id' AS check_name, 'error' AS severity, CAST(count_if(coalesce(move_id IS NULL, false)) AS BIGINT) AS failures FROM moves
    UNION ALL
    SELECT 'stg_pokeapi_moves' AS model_name, 'not_null_move_name' AS check_name, 'error' AS severity, CAST(count_if(coalesce(move_name IS NULL, false)) AS BIGINT) AS failures FROM moves
    UNION ALL
    SELECT 'stg_pokeapi_moves' AS model_name, 'accuracy_in_range' AS check_name, 'warn' AS severity, CAST(count_if(coalesce(accuracy < 0 OR accuracy > 100, false)) AS BIGINT) AS failures FROM moves
    UNION ALL
    SELECT 'stg_pokeapi_moves' AS model_name, 'effect_chance_in_range' AS check_name, 'warn' AS severity, CAST(count_if(coalesce(effect_chance < 0 OR effect_chance > 100, false)) AS BIGINT) AS failures FROM moves
    UNION ALL
    SELECT 'stg_pokeapi_moves' AS model_name, 'pp_in_range' AS check_name, 'warn' AS severity, CAST(count_if(coalesce(pp < 1 OR pp > 40, false)) AS BIGINT) AS failures FROM moves
    UNION ALL
    SELECT 'stg_pokeapi_moves' AS model_name, 'priority_in_range' AS check_name, 'warn' AS severity, CAST(count_if(coalesce(priority < -7 OR priority > 5, false)) AS BIGINT) AS failures FROM moves
    UNION ALL
    SELECT 'stg_pokeapi_moves' AS model_name, 'power_in_range' AS check_name, 'warn' AS severity, CAST(count_if(coalesce(power < 0 OR power > 250, false)) AS BIGINT) AS failures FROM moves
    UNION ALL
    SELECT 'stg_pokeapi_moves', 'unique_moves_move_id', 'error', CAST(COUNT(*) AS BIGINT) FROM (SELECT move_id FROM moves WHERE move_id IS NOT NULL GROUP BY move_id HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'not_null_card_id' AS check_name, 'error' AS severity, CAST(count_if(coalesce(card_id IS NULL, false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'not_null_card_name' AS check_name, 'error' AS severity, CAST(count_if(coalesce(card_name IS NULL, false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'not_null_type_code' AS check_name, 'error' AS severity, CAST(count_if(coalesce(type_code IS NULL, false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'not_null_faction_code' AS check_name, 'error' AS severity, CAST(count_if(coalesce(faction_code IS NULL, false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'side_code_accepted' AS check_name, 'error' AS severity, CAST(count_if(coalesce(side_code NOT IN ('corp', 'runner'), false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'cost_not_negative' AS check_name, 'warn' AS severity, CAST(count_if(coalesce(cost < 0, false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'strength_not_negative' AS check_name, 'warn' AS severity, CAST(count_if(coalesce(strength < 0, false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'advancement_cost_not_negative' AS check_name, 'error' AS severity, CAST(count_if(coalesce(advancement_cost < 0, false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'agenda_points_in_range' AS check_name, 'warn' AS severity, CAST(count_if(coalesce(agenda_points < 0 OR agenda_points > 3, false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'agenda_has_points' AS check_name, 'error' AS severity, CAST(count_if(coalesce(type_code = 'agenda' AND agenda_points IS NULL, false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'ice_has_strength' AS check_name, 'warn' AS severity, CAST(count_if(coalesce(type_code = 'ice' AND strength IS NULL, false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'no_runner_agenda' AS check_name, 'error' AS severity, CAST(count_if(coalesce(type_code = 'agenda' AND side_code = 'runner', false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards' AS model_name, 'advancement_and_points_together' AS check_name, 'warn' AS severity, CAST(count_if(coalesce((advancement_cost IS NULL) <> (agenda_points IS NULL), false)) AS BIGINT) AS failures FROM cards
    UNION ALL
    SELECT 'stg_netrunner_cards', 'unique_cards_card_id', 'error', CAST(COUNT(*) AS BIGINT) FROM (SELECT card_id FROM cards WHERE card_id IS NOT NULL GROUP BY card_id HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'dim_characters' AS model_name, 'not_null_character_key' AS check_name, 'error' AS severity, CAST(count_if(coalesce(character_key IS NULL, false)) AS BIGINT) AS failures FROM dim_characters
    UNION ALL
    SELECT 'dim_characters' AS model_name, 'not_null_universe' AS check_name, 'error' AS severity, CAST(count_if(coalesce(universe IS NULL, false)) AS BIGINT) AS failures FROM dim_characters
    UNION ALL
    SELECT 'dim_characters', 'unique_character_key', 'warn', CAST(COUNT(*) AS BIGINT) FROM (SELECT character_key FROM dim_characters WHERE character_key IS NOT NULL GROUP BY character_key HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'universe_obt' AS model_name, 'not_null_universe' AS check_name, 'error' AS severity, CAST(count_if(coalesce(universe IS NULL, false)) AS BIGINT) AS failures FROM obt
    UNION ALL
    SELECT 'universe_obt' AS model_name, 'not_null_entity_id' AS check_name, 'error' AS severity, CAST(count_if(coalesce(entity_id IS NULL, false)) AS BIGINT) AS failures FROM obt
    UNION ALL
    SELECT 'universe_obt' AS model_name, 'not_null_entity_name' AS check_name, 'warn' AS severity, CAST(count_if(coalesce(entity_name IS NULL, false)) AS BIGINT) AS failures FROM obt
    UNION ALL
    SELECT 'operational', 'saga_character_quality', 'error', CAST(COUNT(*) AS BIGINT) FROM quality
    UNION ALL
    SELECT 'operational', 'saga_films_freshness', 'warn', CAST(count_if(status <> 'pass') AS BIGINT) FROM freshness
)
SELECT model_name, check_name, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checks
