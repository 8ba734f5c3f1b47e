-- Staged moves: digit-guarded numbers (negative priorities become NULL).
SELECT
    id AS move_id, name AS move_name,
    CASE WHEN regexp_full_match(power, '[0-9]+') THEN TRY_CAST(power AS BIGINT) END AS power,
    CASE WHEN regexp_full_match(pp, '[0-9]+') THEN TRY_CAST(pp AS BIGINT) END AS pp,
    CASE WHEN regexp_full_match(accuracy, '[0-9]+') THEN TRY_CAST(accuracy AS BIGINT) END AS accuracy,
    CASE WHEN regexp_full_match(priority, '[0-9]+') THEN TRY_CAST(priority AS BIGINT) END AS priority,
    CASE WHEN regexp_full_match(effect_chance, '[0-9]+') THEN TRY_CAST(effect_chance AS BIGINT) END AS effect_chance,
    damage_class, type, generation, effect_entries
FROM pokeapi_moves
