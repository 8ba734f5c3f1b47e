-- Per primary type: creature count and zero-ignoring stat means.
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
SELECT primary_type, COUNT(*) AS pokemon_count,
    CASE WHEN COUNT(NULLIF(hp, 0)) > 0 THEN CASE WHEN COUNT(NULLIF(hp, 0)) > 0 THEN CAST(CAST((CAST(SUM(NULLIF(hp, 0)) * 1000000 AS HUGEINT) * 20 + COUNT(NULLIF(hp, 0)) * 1000000) // (COUNT(NULLIF(hp, 0)) * 2000000) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(24,6)) END ELSE CAST(0 AS DECIMAL(24,6)) END AS avg_hp, CASE WHEN COUNT(NULLIF(attack, 0)) > 0 THEN CASE WHEN COUNT(NULLIF(attack, 0)) > 0 THEN CAST(CAST((CAST(SUM(NULLIF(attack, 0)) * 1000000 AS HUGEINT) * 20 + COUNT(NULLIF(attack, 0)) * 1000000) // (COUNT(NULLIF(attack, 0)) * 2000000) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(24,6)) END ELSE CAST(0 AS DECIMAL(24,6)) END AS avg_attack, CASE WHEN COUNT(NULLIF(defense, 0)) > 0 THEN CASE WHEN COUNT(NULLIF(defense, 0)) > 0 THEN CAST(CAST((CAST(SUM(NULLIF(defense, 0)) * 1000000 AS HUGEINT) * 20 + COUNT(NULLIF(defense, 0)) * 1000000) // (COUNT(NULLIF(defense, 0)) * 2000000) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(24,6)) END ELSE CAST(0 AS DECIMAL(24,6)) END AS avg_defense,
    CASE WHEN COUNT(NULLIF(special_attack, 0)) > 0 THEN CASE WHEN COUNT(NULLIF(special_attack, 0)) > 0 THEN CAST(CAST((CAST(SUM(NULLIF(special_attack, 0)) * 1000000 AS HUGEINT) * 20 + COUNT(NULLIF(special_attack, 0)) * 1000000) // (COUNT(NULLIF(special_attack, 0)) * 2000000) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(24,6)) END ELSE CAST(0 AS DECIMAL(24,6)) END AS avg_special_attack, CASE WHEN COUNT(NULLIF(special_defense, 0)) > 0 THEN CASE WHEN COUNT(NULLIF(special_defense, 0)) > 0 THEN CAST(CAST((CAST(SUM(NULLIF(special_defense, 0)) * 1000000 AS HUGEINT) * 20 + COUNT(NULLIF(special_defense, 0)) * 1000000) // (COUNT(NULLIF(special_defense, 0)) * 2000000) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(24,6)) END ELSE CAST(0 AS DECIMAL(24,6)) END AS avg_special_defense,
    CASE WHEN COUNT(NULLIF(speed, 0)) > 0 THEN CASE WHEN COUNT(NULLIF(speed, 0)) > 0 THEN CAST(CAST((CAST(SUM(NULLIF(speed, 0)) * 1000000 AS HUGEINT) * 20 + COUNT(NULLIF(speed, 0)) * 1000000) // (COUNT(NULLIF(speed, 0)) * 2000000) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(24,6)) END ELSE CAST(0 AS DECIMAL(24,6)) END AS avg_speed, CASE WHEN COUNT(NULLIF(total, 0)) > 0 THEN CASE WHEN COUNT(NULLIF(total, 0)) > 0 THEN CAST(CAST((CAST(SUM(NULLIF(total, 0)) * 1000000 AS HUGEINT) * 20 + COUNT(NULLIF(total, 0)) * 1000000) // (COUNT(NULLIF(total, 0)) * 2000000) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(24,6)) END ELSE CAST(0 AS DECIMAL(24,6)) END AS avg_total
FROM creature GROUP BY primary_type
