-- Per-starship whole-number measures, film count and ordered film list.
WITH ship_edges AS (
    SELECT DISTINCT film_id, starship_id FROM (
        SELECT f.id AS film_id, TRY_CAST(x AS BIGINT) AS starship_id
        FROM swapi_films f, unnest(CASE WHEN json_valid(f.starships) THEN CASE WHEN json_type(f.starships) = 'ARRAY' THEN from_json(f.starships, '["VARCHAR"]') END END) AS t(x) WHERE regexp_full_match(x, '[0-9]+')
        UNION ALL
        SELECT TRY_CAST(x AS BIGINT), c.id FROM swapi_starships c, unnest(CASE WHEN json_valid(c.films) THEN CASE WHEN json_type(c.films) = 'ARRAY' THEN from_json(c.films, '["VARCHAR"]') END END) AS t(x) WHERE regexp_full_match(x, '[0-9]+')
    )
    WHERE film_id IN (SELECT id FROM swapi_films) AND starship_id IN (SELECT id FROM swapi_starships)
),
per_ship AS (
    SELECT e.starship_id, COUNT(*) AS film_count,
        string_agg(f.title, ', ' ORDER BY f.episode_id ASC NULLS LAST, f.film_id ASC) AS film_list
    FROM ship_edges e
    JOIN (SELECT id AS film_id, title, CASE WHEN regexp_full_match(episode_id, '[0-9]+') THEN TRY_CAST(episode_id AS INTEGER) END AS episode_id FROM swapi_films) f USING (film_id)
    GROUP BY e.starship_id
),
staged AS (
    SELECT id AS starship_id, name AS starship_name, starship_class,
        CASE WHEN regexp_full_match(cost_in_credits, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(cost_in_credits AS DECIMAL(24,6)) END AS cost_in_credits,
        CASE WHEN regexp_full_match(replace(length, ',', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(length, ',', '') AS DECIMAL(24,6)) END AS length,
        CASE WHEN regexp_full_match(rtrim(max_atmosphering_speed, 'km'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(rtrim(max_atmosphering_speed, 'km') AS DECIMAL(24,6)) END AS max_atmosphering_speed,
        CASE WHEN regexp_full_match(hyperdrive_rating, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(hyperdrive_rating AS DECIMAL(24,6)) END AS hyperdrive_rating,
        CASE WHEN regexp_full_match("MGLT", '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST("MGLT" AS DECIMAL(24,6)) END AS mglt
    FROM swapi_starships
),
fact_starships AS (
    SELECT s.starship_id, s.starship_name, s.starship_class,
        CASE WHEN cost_in_credits = floor(cost_in_credits) THEN cost_in_credits END AS cost_in_credits,
        s.length,
        CASE WHEN max_atmosphering_speed = floor(max_atmosphering_speed) THEN max_atmosphering_speed END AS max_atmosphering_speed,
        s.hyperdrive_rating,
        CASE WHEN mglt = floor(mglt) THEN mglt END AS mglt,
        coalesce(p.film_count, 0) AS film_count,
        p.film_list
    FROM staged s LEFT JOIN per_ship p USING (starship_id)
)
SELECT * FROM fact_starships
