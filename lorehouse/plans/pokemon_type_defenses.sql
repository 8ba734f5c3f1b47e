-- Damage multiplier of every attacking type against every creature that has a type.
WITH types AS (
    SELECT name, arg_min(damage_relations, id) AS relations FROM (SELECT name, id, coalesce(damage_relations, '') AS damage_relations FROM pokeapi_types) WHERE name IS NOT NULL GROUP BY name
), known AS (
    SELECT name, CASE WHEN json_valid(relations) THEN relations::JSON END AS relations FROM types
), effects AS (
    SELECT a.name AS attacker, d.name AS defender,
        CASE WHEN list_contains(CAST(d.relations -> '$.no_damage_from[*].name' AS JSON[])::VARCHAR[], '"' || a.name || '"') THEN 0.0
            WHEN list_contains(CAST(d.relations -> '$.half_damage_from[*].name' AS JSON[])::VARCHAR[], '"' || a.name || '"') THEN 0.5
            WHEN list_contains(CAST(d.relations -> '$.double_damage_from[*].name' AS JSON[])::VARCHAR[], '"' || a.name || '"') THEN 2.0 ELSE 1.0 END AS effect
    FROM known a CROSS JOIN known d
), own AS (
    SELECT DISTINCT p.id, p.name, e.value ->> '$.type.name' AS type
    FROM pokeapi_pokemon p, json_each(CASE WHEN json_valid(p.types) THEN p.types::JSON END) e
    WHERE e.value ->> '$.type.name' IS NOT NULL
)
SELECT o.id AS pokemon_id, o.name AS pokemon_name, t.name AS attacking_type, CAST(product(coalesce(e.effect, 1)) AS DOUBLE) AS multiplier
FROM own o CROSS JOIN known t LEFT JOIN effects e ON e.attacker = t.name AND e.defender = o.type
GROUP BY ALL
