-- Every path from planet to resident person to film, with distance and node list.
WITH RECURSIVE ce AS (SELECT f.id AS film_id, TRY_CAST(x AS BIGINT) AS people_id
        FROM swapi_films f, unnest(CASE WHEN json_valid(f.characters) THEN CASE WHEN json_type(f.characters) = 'ARRAY' THEN from_json(f.characters, '["VARCHAR"]') END END) AS t(x)
        WHERE regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IN (SELECT id FROM swapi_people)),
edges AS (
    SELECT DISTINCT parent, child FROM (
        SELECT 'planet:' || CAST(TRY_CAST(homeworld AS BIGINT) AS VARCHAR) AS parent, 'person:' || CAST(id AS VARCHAR) AS child
        FROM swapi_people WHERE TRY_CAST(homeworld AS BIGINT) IS NOT NULL
        UNION ALL
        SELECT 'person:' || CAST(people_id AS VARCHAR), 'film:' || CAST(film_id AS VARCHAR) FROM ce
    )
),
nodes AS (SELECT parent AS node FROM edges UNION SELECT child FROM edges),
paths(start_node, end_node, distance, path) AS (
    SELECT node, node, 0, [node] FROM nodes
    UNION ALL
    SELECT p.start_node, e.child, p.distance + 1, list_append(p.path, e.child)
    FROM paths p JOIN edges e ON p.end_node = e.parent
)
SELECT start_node, end_node, CAST(distance AS INTEGER) AS distance, path FROM paths
