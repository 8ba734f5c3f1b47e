-- Person-by-film wide table: the person's own homeworld, one row per film, people without films kept.
WITH ce AS (SELECT DISTINCT f.id AS film_id, TRY_CAST(x AS BIGINT) AS people_id
        FROM swapi_films f, unnest(CASE WHEN json_valid(f.characters) THEN CASE WHEN json_type(f.characters) = 'ARRAY' THEN from_json(f.characters, '["VARCHAR"]') END END) AS t(x)
        WHERE regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IN (SELECT id FROM swapi_people)),
p AS (
    SELECT id AS people_id, name, lower(coalesce(hair_color, 'unknown')) AS hair_color,
        lower(coalesce(skin_color, 'unknown')) AS skin_color, lower(coalesce(eye_color, 'unknown')) AS eye_color,
        birth_year, lower(coalesce(gender, 'unknown')) AS gender, TRY_CAST(homeworld AS BIGINT) AS planet_id,
        CAST(CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS DECIMAL(24,6)) AS height_cm, CAST(CASE WHEN regexp_full_match(mass, '[0-9]+') THEN TRY_CAST(mass AS BIGINT) END AS DECIMAL(24,6)) AS mass_kg
    FROM swapi_people
),
pl AS (
    SELECT id AS planet_id, name, CASE WHEN regexp_full_match(rotation_period, '[0-9]+') THEN TRY_CAST(rotation_period AS BIGINT) END AS rotation_period, CASE WHEN regexp_full_match(orbital_period, '[0-9]+') THEN TRY_CAST(orbital_period AS BIGINT) END AS orbital_period,
        CASE WHEN regexp_full_match(diameter, '[0-9]+') THEN TRY_CAST(diameter AS BIGINT) END AS diameter, climate, gravity, terrain, CASE WHEN regexp_full_match(surface_water, '[0-9]+') THEN TRY_CAST(surface_water AS BIGINT) END AS surface_water,
        CASE WHEN regexp_full_match(population, '[0-9]+') THEN TRY_CAST(population AS BIGINT) END AS population
    FROM swapi_planets
),
f AS (
    SELECT id AS film_id, title, CASE WHEN regexp_full_match(episode_id, '[0-9]+') THEN TRY_CAST(episode_id AS INTEGER) END AS episode_id, opening_crawl, director, producer,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(release_date AS DATE) END AS release_date
    FROM swapi_films
)
SELECT CASE WHEN p.people_id IS NOT NULL THEN md5(CAST(p.people_id AS VARCHAR)) END AS character_key, p.people_id, p.name AS character_name, p.height_cm, p.mass_kg, p.hair_color, p.skin_color,
    p.eye_color, p.birth_year, p.gender, CASE WHEN pl.planet_id IS NOT NULL THEN md5(CAST(pl.planet_id AS VARCHAR)) END AS planet_key, pl.planet_id, pl.name AS planet_name, pl.climate, pl.terrain, pl.population,
    CASE WHEN f.film_id IS NOT NULL THEN md5(CAST(f.film_id AS VARCHAR)) END AS film_key, f.film_id, f.title AS film_title, f.episode_id, f.director, f.release_date
FROM p LEFT JOIN pl ON pl.planet_id = p.planet_id LEFT JOIN ce ON ce.people_id = p.people_id LEFT JOIN f ON f.film_id = ce.film_id
