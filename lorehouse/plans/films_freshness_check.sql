-- Newest film release against a cutoff ten years before today.
WITH d AS (
    SELECT max(CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(release_date AS DATE) END) AS latest_release_date
    FROM swapi_films
)
SELECT latest_release_date, CAST(current_date - INTERVAL 10 YEAR AS DATE) AS comparison_date,
    CASE WHEN latest_release_date >= CAST(current_date - INTERVAL 10 YEAR AS DATE) THEN 'pass' ELSE 'warn' END AS status
FROM d
