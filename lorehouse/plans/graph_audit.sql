-- Roots, fan-out and fan-in of the graph from planets over residents to films.
WITH links AS (
    SELECT DISTINCT 'person' AS parent_type, try_cast(e.value ->> '$' AS BIGINT) AS parent_id, 'film' AS child_type, f.id AS child_id
    FROM swapi_films f, json_each(CASE WHEN json_valid(f.characters) THEN f.characters::JSON END) e
    WHERE try_cast(e.value ->> '$' AS BIGINT) IN (SELECT id FROM swapi_people)
    UNION ALL
    SELECT 'planet', try_cast(homeworld AS BIGINT), 'person', id FROM swapi_people WHERE try_cast(homeworld AS BIGINT) IN (SELECT id FROM swapi_planets)
), nodes AS (
    SELECT 'planet' AS node_type, id AS node_id FROM swapi_planets UNION ALL SELECT 'person', id FROM swapi_people UNION ALL SELECT 'film', id FROM swapi_films
), leaves AS (
    SELECT * FROM nodes ANTI JOIN links ON parent_type = node_type AND parent_id = node_id
), parents AS (
    SELECT node_type, node_id, count(parent_id) AS degree FROM nodes LEFT JOIN links ON child_type = node_type AND child_id = node_id GROUP BY ALL
)
SELECT node_type, node_id, 'root' AS finding, degree FROM parents WHERE degree = 0
UNION ALL
SELECT node_type, node_id, 'fan_in', degree FROM parents WHERE degree >= 7
UNION ALL
SELECT parent_type, parent_id, 'fan_out', count(*) FROM links JOIN leaves ON child_type = node_type AND child_id = node_id GROUP BY ALL HAVING count(*) >= 3
