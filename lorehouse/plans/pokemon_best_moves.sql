-- The hardest hit of every creature on every type.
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
), damaging AS (
    SELECT name, try_cast(power AS DOUBLE) AS power, CASE WHEN json_valid(type) THEN type ->> '$.name' END AS type FROM pokeapi_moves
    WHERE regexp_full_match(power, '[0-9]+') AND name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1
), learned AS (
    SELECT DISTINCT p.id, p.name, e.value ->> '$.move.name' AS move FROM pokeapi_pokemon p, json_each(CASE WHEN json_valid(p.moves) THEN p.moves::JSON END) e
), hits AS (
    SELECT l.id, l.name, k.name AS defending_type, l.move, d.power * coalesce(f.effect, 1) AS damage
    FROM learned l JOIN damaging d ON d.name = l.move AND d.power > 0 AND d.type IS NOT NULL CROSS JOIN known k
    LEFT JOIN effects f ON f.attacker = d.type AND f.defender = k.name
)
SELECT id AS pokemon_id, name AS pokemon_name, defending_type, move AS best_move, CAST(damage AS DOUBLE) AS damage FROM hits
QUALIFY row_number() OVER (PARTITION BY id, defending_type ORDER BY damage DESC, move) = 1
