-- Staged items: digit-guarded cost and fling power.
SELECT id AS item_id,
    CASE WHEN regexp_full_match(cost, '[0-9]+') THEN TRY_CAST(cost AS BIGINT) END AS cost,
    CASE WHEN regexp_full_match(fling_power, '[0-9]+') THEN TRY_CAST(fling_power AS BIGINT) END AS fling_power,
    name AS item_name, * EXCLUDE (id, name, cost, fling_power)
FROM pokeapi_items
