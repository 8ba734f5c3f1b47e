-- Staged cards: thirteen digit-guarded measures; title becomes card_name.
SELECT
    id AS card_id, code, title AS card_name, type_code, faction_code, pack_code, side_code, keywords, text,
    CASE WHEN regexp_full_match(agenda_points, '[0-9]+') THEN TRY_CAST(agenda_points AS BIGINT) END AS agenda_points,
    CASE WHEN regexp_full_match(position, '[0-9]+') THEN TRY_CAST(position AS BIGINT) END AS position,
    CASE WHEN regexp_full_match(quantity, '[0-9]+') THEN TRY_CAST(quantity AS BIGINT) END AS quantity,
    CASE WHEN regexp_full_match(deck_limit, '[0-9]+') THEN TRY_CAST(deck_limit AS BIGINT) END AS deck_limit,
    CASE WHEN regexp_full_match(minimum_deck_size, '[0-9]+') THEN TRY_CAST(minimum_deck_size AS BIGINT) END AS minimum_deck_size,
    CASE WHEN regexp_full_match(memory_cost, '[0-9]+') THEN TRY_CAST(memory_cost AS BIGINT) END AS memory_cost,
    CASE WHEN regexp_full_match(influence_limit, '[0-9]+') THEN TRY_CAST(influence_limit AS BIGINT) END AS influence_limit,
    CASE WHEN regexp_full_match(strength, '[0-9]+') THEN TRY_CAST(strength AS BIGINT) END AS strength,
    CASE WHEN regexp_full_match(base_link, '[0-9]+') THEN TRY_CAST(base_link AS BIGINT) END AS base_link,
    CASE WHEN regexp_full_match(cost, '[0-9]+') THEN TRY_CAST(cost AS BIGINT) END AS cost,
    CASE WHEN regexp_full_match(trash_cost, '[0-9]+') THEN TRY_CAST(trash_cost AS BIGINT) END AS trash_cost,
    CASE WHEN regexp_full_match(faction_cost, '[0-9]+') THEN TRY_CAST(faction_cost AS BIGINT) END AS faction_cost,
    CASE WHEN regexp_full_match(advancement_cost, '[0-9]+') THEN TRY_CAST(advancement_cost AS BIGINT) END AS advancement_cost
FROM netrunner_cards
WHERE code IS NOT NULL
