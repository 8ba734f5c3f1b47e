-- Every day from the first film release up to, not including, the last.
WITH d AS (
    SELECT CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(release_date AS DATE) END AS r
    FROM swapi_films
),
b AS (SELECT min(r) AS lo, max(r) AS hi FROM d)
SELECT CAST(unnest(range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
FROM b WHERE hi > lo
