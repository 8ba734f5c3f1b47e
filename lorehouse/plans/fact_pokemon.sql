-- Per-creature types, metric size, HP, total stats and legendary flags.
WITH profile AS (
    SELECT pokemon_id, pokemon_name, height, weight, t, s, sp, a,
        list_filter(t, lambda x: x.slot = 1)[1].type.name AS primary_type,
        list_filter(t, lambda x: x.slot = 2)[1].type.name AS secondary_type,
        CASE WHEN s IS NULL OR len(s) = 0 THEN NULL WHEN len(list_filter(s, lambda x: x.stat.name = 'hp')) > 0 THEN list_filter(s, lambda x: x.stat.name = 'hp')[1].base_stat ELSE 0 END AS hp,
        CASE WHEN s IS NULL OR len(s) = 0 THEN NULL WHEN len(list_filter(s, lambda x: x.stat.name = 'attack')) > 0 THEN list_filter(s, lambda x: x.stat.name = 'attack')[1].base_stat ELSE 0 END AS attack,
        CASE WHEN s IS NULL OR len(s) = 0 THEN NULL WHEN len(list_filter(s, lambda x: x.stat.name = 'defense')) > 0 THEN list_filter(s, lambda x: x.stat.name = 'defense')[1].base_stat ELSE 0 END AS defense,
        CASE WHEN s IS NULL OR len(s) = 0 THEN NULL WHEN len(list_filter(s, lambda x: x.stat.name = 'special-attack')) > 0 THEN list_filter(s, lambda x: x.stat.name = 'special-attack')[1].base_stat ELSE 0 END AS special_attack,
        CASE WHEN s IS NULL OR len(s) = 0 THEN NULL WHEN len(list_filter(s, lambda x: x.stat.name = 'special-defense')) > 0 THEN list_filter(s, lambda x: x.stat.name = 'special-defense')[1].base_stat ELSE 0 END AS special_defense,
        CASE WHEN s IS NULL OR len(s) = 0 THEN NULL WHEN len(list_filter(s, lambda x: x.stat.name = 'speed')) > 0 THEN list_filter(s, lambda x: x.stat.name = 'speed')[1].base_stat ELSE 0 END AS speed
    FROM (
        SELECT id AS pokemon_id, name AS pokemon_name,
            CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS height, CASE WHEN regexp_full_match(weight, '[0-9]+') THEN TRY_CAST(weight AS BIGINT) END AS weight,
            CASE WHEN json_valid(types) THEN CASE WHEN json_type(types) = 'ARRAY' THEN from_json(types, '[{"slot":"INTEGER","type":{"name":"VARCHAR"}}]') END END AS t,
            CASE WHEN json_valid(stats) THEN CASE WHEN json_type(stats) = 'ARRAY' THEN from_json(stats, '[{"base_stat":"INTEGER","stat":{"name":"VARCHAR"}}]') END END AS s,
            CASE WHEN json_valid(species) THEN species END AS sp,
            CASE WHEN json_valid(abilities) THEN CASE WHEN json_type(abilities) = 'ARRAY' THEN from_json(abilities, '[{"ability":{"name":"VARCHAR"},"is_hidden":"BOOLEAN","slot":"INTEGER"}]') END END AS a
        FROM pokeapi_pokemon
    )
),
creature AS (
    SELECT *, hp + attack + defense + special_attack + special_defense + speed AS total FROM profile
)
SELECT pokemon_id, pokemon_name, primary_type, secondary_type,
    CAST(CAST(height AS DECIMAL(24,6)) * 0.1 AS DECIMAL(24,6)) AS height_m,
    CAST(CAST(weight AS DECIMAL(24,6)) * 0.1 AS DECIMAL(24,6)) AS weight_kg,
    hp, total AS total_stats,
    coalesce(TRY_CAST(json_extract(sp, '$.is_legendary') AS BOOLEAN), false) AS is_legendary,
    coalesce(TRY_CAST(json_extract(sp, '$.is_mythical') AS BOOLEAN), false) AS is_mythical
FROM creature
