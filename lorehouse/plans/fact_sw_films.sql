-- Per-film cast make-up, percentages and linked-entity counts.
WITH ce AS (SELECT f.id AS film_id, TRY_CAST(x AS BIGINT) AS people_id
        FROM swapi_films f, unnest(CASE WHEN json_valid(f.characters) THEN CASE WHEN json_type(f.characters) = 'ARRAY' THEN from_json(f.characters, '["VARCHAR"]') END END) AS t(x)
        WHERE regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IN (SELECT id FROM swapi_people)),
pe AS (SELECT f.id AS film_id, TRY_CAST(x AS BIGINT) AS planet_id
        FROM swapi_films f, unnest(CASE WHEN json_valid(f.planets) THEN CASE WHEN json_type(f.planets) = 'ARRAY' THEN from_json(f.planets, '["VARCHAR"]') END END) AS t(x)
        WHERE regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IN (SELECT id FROM swapi_planets)),
se AS (SELECT f.id AS film_id, TRY_CAST(x AS BIGINT) AS species_id
        FROM swapi_films f, unnest(CASE WHEN json_valid(f.species) THEN CASE WHEN json_type(f.species) = 'ARRAY' THEN from_json(f.species, '["VARCHAR"]') END END) AS t(x)
        WHERE regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IN (SELECT id FROM swapi_species)),
st AS (SELECT film_id, starship_id FROM (
        SELECT f.id AS film_id, TRY_CAST(x AS BIGINT) AS starship_id FROM swapi_films f, unnest(CASE WHEN json_valid(f.starships) THEN CASE WHEN json_type(f.starships) = 'ARRAY' THEN from_json(f.starships, '["VARCHAR"]') END END) AS t(x) WHERE regexp_full_match(x, '[0-9]+')
        UNION ALL
        SELECT TRY_CAST(x AS BIGINT), c.id FROM swapi_starships c, unnest(CASE WHEN json_valid(c.films) THEN CASE WHEN json_type(c.films) = 'ARRAY' THEN from_json(c.films, '["VARCHAR"]') END END) AS t(x) WHERE regexp_full_match(x, '[0-9]+')
    ) WHERE film_id IN (SELECT id FROM swapi_films) AND starship_id IN (SELECT id FROM swapi_starships)),
ve AS (SELECT film_id, vehicle_id FROM (
        SELECT f.id AS film_id, TRY_CAST(x AS BIGINT) AS vehicle_id FROM swapi_films f, unnest(CASE WHEN json_valid(f.vehicles) THEN CASE WHEN json_type(f.vehicles) = 'ARRAY' THEN from_json(f.vehicles, '["VARCHAR"]') END END) AS t(x) WHERE regexp_full_match(x, '[0-9]+')
        UNION ALL
        SELECT TRY_CAST(x AS BIGINT), c.id FROM swapi_vehicles c, unnest(CASE WHEN json_valid(c.films) THEN CASE WHEN json_type(c.films) = 'ARRAY' THEN from_json(c.films, '["VARCHAR"]') END END) AS t(x) WHERE regexp_full_match(x, '[0-9]+')
    ) WHERE film_id IN (SELECT id FROM swapi_films) AND vehicle_id IN (SELECT id FROM swapi_vehicles)),
cast_rows AS (
    SELECT DISTINCT ce.film_id, ce.people_id, lower(trim(p.gender)) AS gender,
        coalesce(lower(p.name) IN ('luke skywalker', 'darth vader', 'obi-wan kenobi', 'yoda', 'emperor palpatine',
            'count dooku', 'qui-gon jinn', 'mace windu', 'rey', 'kylo ren', 'anakin skywalker', 'leia organa',
            'ahsoka tano', 'darth maul'), false) AS force_user
    FROM ce JOIN swapi_people p ON p.id = ce.people_id
),
c AS (
    SELECT film_id, COUNT(*) AS character_count, CAST(count_if(gender = 'male') AS BIGINT) AS male_count,
        CAST(count_if(gender = 'female') AS BIGINT) AS female_count, CAST(count_if(force_user) AS BIGINT) AS force_user_count
    FROM cast_rows GROUP BY film_id
),
counts AS (
    SELECT f.id AS film_id,
        coalesce(c.character_count, 0) AS character_count, coalesce(c.male_count, 0) AS male_count,
        coalesce(c.female_count, 0) AS female_count, coalesce(c.force_user_count, 0) AS force_user_count,
        (SELECT COUNT(DISTINCT planet_id) FROM pe WHERE pe.film_id = f.id) AS planet_count,
        (SELECT COUNT(DISTINCT species_id) FROM se WHERE se.film_id = f.id) AS species_count,
        (SELECT COUNT(DISTINCT starship_id) FROM st WHERE st.film_id = f.id) AS starship_count,
        (SELECT COUNT(DISTINCT vehicle_id) FROM ve WHERE ve.film_id = f.id) AS vehicle_count
    FROM swapi_films f LEFT JOIN c ON c.film_id = f.id
)
SELECT film_id, character_count, male_count, female_count, force_user_count,
    CASE WHEN character_count <> 0 THEN CAST(CAST(sign(100 * female_count) * ((abs(CAST(100 * female_count AS HUGEINT)) * 20 + character_count) // (2 * character_count)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(24,6)) END AS female_percentage,
    CASE WHEN character_count <> 0 THEN CAST(CAST(sign(100 * force_user_count) * ((abs(CAST(100 * force_user_count AS HUGEINT)) * 20 + character_count) // (2 * character_count)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(24,6)) END AS force_percentage,
    planet_count, species_count, starship_count, vehicle_count,
    CASE WHEN character_count <> 0 THEN CAST(CAST(sign(vehicle_count + starship_count) * ((abs(CAST(vehicle_count + starship_count AS HUGEINT)) * 200 + character_count) // (2 * character_count)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,6)) END AS vehicles_per_character
FROM counts
