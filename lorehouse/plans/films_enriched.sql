-- Per film: array lengths, trilogy and era from the episode number.
WITH f AS (
    SELECT id AS film_id,
        CASE WHEN regexp_full_match(episode_id, '[0-9]+') THEN TRY_CAST(episode_id AS INTEGER) END AS episode_id,
        characters, planets, starships, vehicles, species
    FROM swapi_films
)
SELECT film_id, episode_id,
    coalesce(CASE WHEN json_valid(characters) THEN CASE WHEN json_type(characters) = 'ARRAY' THEN json_array_length(characters) END END, 0)::INTEGER AS character_count,
    coalesce(CASE WHEN json_valid(planets) THEN CASE WHEN json_type(planets) = 'ARRAY' THEN json_array_length(planets) END END, 0)::INTEGER AS planet_count,
    coalesce(CASE WHEN json_valid(starships) THEN CASE WHEN json_type(starships) = 'ARRAY' THEN json_array_length(starships) END END, 0)::INTEGER AS starship_count,
    coalesce(CASE WHEN json_valid(vehicles) THEN CASE WHEN json_type(vehicles) = 'ARRAY' THEN json_array_length(vehicles) END END, 0)::INTEGER AS vehicle_count,
    coalesce(CASE WHEN json_valid(species) THEN CASE WHEN json_type(species) = 'ARRAY' THEN json_array_length(species) END END, 0)::INTEGER AS species_count,
    CASE WHEN episode_id BETWEEN 1 AND 3 THEN 'Prequel Trilogy' WHEN episode_id BETWEEN 4 AND 6 THEN 'Original Trilogy'
         WHEN episode_id BETWEEN 7 AND 9 THEN 'Sequel Trilogy' ELSE 'Anthology' END AS trilogy,
    CASE WHEN episode_id BETWEEN 1 AND 3 THEN 'Republic Era' WHEN episode_id BETWEEN 4 AND 6 THEN 'Imperial Era'
         WHEN episode_id BETWEEN 7 AND 9 THEN 'New Republic Era' ELSE 'Various' END AS era
FROM f
