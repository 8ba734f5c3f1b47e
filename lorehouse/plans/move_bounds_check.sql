-- Guarded move measures outside their declared bounds.
WITH m AS (
    SELECT id AS move_id, CASE WHEN regexp_full_match(accuracy, '[0-9]+') THEN TRY_CAST(accuracy AS BIGINT) END AS accuracy, CASE WHEN regexp_full_match(effect_chance, '[0-9]+') THEN TRY_CAST(effect_chance AS BIGINT) END AS effect_chance,
        CASE WHEN regexp_full_match(pp, '[0-9]+') THEN TRY_CAST(pp AS BIGINT) END AS pp, CASE WHEN regexp_full_match(power, '[0-9]+') THEN TRY_CAST(power AS BIGINT) END AS power
    FROM pokeapi_moves
)
SELECT move_id, 'accuracy' AS rule, accuracy AS value FROM m WHERE accuracy NOT BETWEEN 0 AND 100
UNION ALL SELECT move_id, 'effect_chance', effect_chance FROM m WHERE effect_chance NOT BETWEEN 0 AND 100
UNION ALL SELECT move_id, 'pp', pp FROM m WHERE pp NOT BETWEEN 1 AND 40
UNION ALL SELECT move_id, 'power', power FROM m WHERE power NOT BETWEEN 0 AND 250
