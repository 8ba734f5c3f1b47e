-- Card power score and tier by card type.
WITH c AS (
    SELECT id AS card_id, code, type_code,
        coalesce(CASE WHEN regexp_full_match(advancement_cost, '[0-9]+') THEN TRY_CAST(advancement_cost AS BIGINT) END, 0) AS adv, coalesce(CASE WHEN regexp_full_match(strength, '[0-9]+') THEN TRY_CAST(strength AS BIGINT) END, 0) AS strength,
        coalesce(CASE WHEN regexp_full_match(cost, '[0-9]+') THEN TRY_CAST(cost AS BIGINT) END, 0) AS cost
    FROM netrunner_cards WHERE code IS NOT NULL
)
SELECT card_id, code, type_code,
    CAST(CASE WHEN type_code = 'agenda' THEN adv * 2 WHEN type_code IN ('ice', 'program') THEN strength * 3 ELSE cost * 2 END AS BIGINT) AS power_score,
    CASE WHEN type_code = 'agenda' AND adv >= 5 THEN 'High'
         WHEN type_code IN ('ice', 'program') AND strength >= 4 THEN 'High'
         WHEN cost >= 4 THEN 'High'
         WHEN type_code = 'agenda' AND adv >= 3 THEN 'Medium'
         WHEN type_code IN ('ice', 'program') AND strength >= 2 THEN 'Medium'
         WHEN cost >= 2 THEN 'Medium'
         ELSE 'Low' END AS power_tier
FROM c
