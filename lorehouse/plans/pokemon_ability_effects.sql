-- English effect texts, generation and number of holders of every ability.
WITH held AS (
    SELECT DISTINCT p.id, e.value ->> '$.ability.name' AS name
    FROM pokeapi_pokemon p, json_each(CASE WHEN json_valid(p.abilities) THEN p.abilities::JSON END) e
), english AS (
    SELECT a.id, arg_min(e.value ->> '$.effect', e.rowid) AS effect, arg_min(e.value ->> '$.short_effect', e.rowid) AS short_effect
    FROM pokeapi_abilities a, json_each(CASE WHEN json_valid(a.effect_entries) THEN a.effect_entries::JSON END) e
    WHERE e.value ->> '$.language.name' = 'en' GROUP BY a.id
), generation AS (
    SELECT id, CASE WHEN json_valid(generation) THEN generation ->> '$.name' END AS name, CASE WHEN json_valid(generation) THEN generation ->> '$.url' END AS url
    FROM pokeapi_abilities
)
SELECT a.id AS ability_id, a.name AS ability_name, g.name AS generation_name,
    try_cast(regexp_extract(g.url, '(\d+)/?$', 1) AS INTEGER) AS generation_number,
    e.effect AS effect_description, e.short_effect AS short_description,
    (SELECT count(*) FROM held h WHERE h.name = a.name) AS pokemon_count
FROM pokeapi_abilities a LEFT JOIN english e USING (id) LEFT JOIN generation g USING (id)
