-- Film dimension with distinct linked-entity counts, saga, era, year and bands.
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
f AS (
    SELECT id AS film_id, title, CASE WHEN regexp_full_match(episode_id, '[0-9]+') THEN TRY_CAST(episode_id AS INTEGER) END AS episode_id, opening_crawl, director, producer,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(release_date AS DATE) END AS release_date
    FROM swapi_films
),
c AS (
    SELECT f.*,
        (SELECT COUNT(DISTINCT people_id) FROM ce WHERE ce.film_id = f.film_id) AS character_count,
        (SELECT COUNT(DISTINCT planet_id) FROM pe WHERE pe.film_id = f.film_id) AS planet_count,
        (SELECT COUNT(DISTINCT vehicle_id) FROM ve WHERE ve.film_id = f.film_id) AS vehicle_count,
        (SELECT COUNT(DISTINCT starship_id) FROM st WHERE st.film_id = f.film_id) AS starship_count,
        (SELECT COUNT(DISTINCT species_id) FROM se WHERE se.film_id = f.film_id) AS species_count
    FROM f
)
SELECT md5(concat_ws('-', coalesce(CAST(film_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS film_key, film_id, title AS film_title, episode_id, opening_crawl, director, producer, release_date,
    CASE WHEN episode_id BETWEEN 1 AND 3 THEN 'Prequel Trilogy' WHEN episode_id BETWEEN 4 AND 6 THEN 'Original Trilogy'
         WHEN episode_id BETWEEN 7 AND 9 THEN 'Sequel Trilogy' ELSE 'Anthology Films' END AS film_saga,
    CASE WHEN episode_id BETWEEN 1 AND 3 THEN 'Republic Era' WHEN episode_id BETWEEN 4 AND 6 THEN 'Imperial Era'
         WHEN episode_id BETWEEN 7 AND 9 THEN 'New Republic Era' ELSE 'Various' END AS era,
    CAST(year(release_date) AS INTEGER) AS release_year,
    character_count, planet_count, vehicle_count, starship_count, species_count,
    character_count + planet_count + vehicle_count + starship_count + species_count AS total_entity_count,
    CASE WHEN character_count <= 10 THEN 'Small Cast' WHEN character_count <= 25 THEN 'Medium Cast' ELSE 'Large Cast' END AS cast_size_category,
    CASE WHEN episode_id IN (4, 5, 6) THEN 'Foundational' WHEN episode_id IN (1, 2, 3, 7, 8, 9) THEN 'Main Saga'
         ELSE 'Extended Universe' END AS film_importance
FROM c
