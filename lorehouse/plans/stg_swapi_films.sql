-- Staged films: integer episode, validated release date, id arrays as text.
SELECT
    id AS film_id, title,
    CASE WHEN regexp_full_match(episode_id, '[0-9]+') THEN TRY_CAST(episode_id AS INTEGER) END AS episode_id,
    director, producer,
    CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(release_date AS DATE) END AS release_date,
    characters, planets, starships, vehicles, species
FROM swapi_films
