-- Smallest number of shared films between person 1 and everyone else.
WITH RECURSIVE links AS (
    SELECT DISTINCT f.id AS film_id, try_cast(e.value ->> '$' AS BIGINT) AS people_id
    FROM swapi_films f, json_each(CASE WHEN json_valid(f.characters) THEN f.characters::JSON END) e
    WHERE try_cast(e.value ->> '$' AS BIGINT) IN (SELECT id FROM swapi_people)
), pairs AS (
    SELECT DISTINCT a.people_id AS a, b.people_id AS b FROM links a JOIN links b USING (film_id)
), steps AS (
    SELECT CAST(1 AS BIGINT) AS people_id, 0 AS separation
    UNION
    SELECT b, separation + 1 FROM steps JOIN pairs ON a = people_id WHERE separation < 20
)
SELECT p.id AS people_id, p.name, min(s.separation) AS separation
FROM swapi_people p LEFT JOIN steps s ON s.people_id = p.id GROUP BY ALL
