-- Card dimension: staged cards projected and renamed.
SELECT id AS card_id, code, title AS card_name, type_code, faction_code, pack_code, side_code,
    CASE WHEN regexp_full_match(cost, '[0-9]+') THEN TRY_CAST(cost AS BIGINT) END AS cost, CASE WHEN regexp_full_match(strength, '[0-9]+') THEN TRY_CAST(strength AS BIGINT) END AS strength, CASE WHEN regexp_full_match(agenda_points, '[0-9]+') THEN TRY_CAST(agenda_points AS BIGINT) END AS agenda_points
FROM netrunner_cards WHERE code IS NOT NULL
