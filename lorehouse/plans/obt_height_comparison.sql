-- Count and height statistics per universe and height band.
WITH obt AS (
    SELECT *,
        CASE WHEN height_cm > 200 THEN 'Tall' WHEN height_cm BETWEEN 100 AND 200 THEN 'Medium'
             WHEN height_cm < 100 THEN 'Short' ELSE 'Unknown' END AS height_category,
        CASE WHEN weight_kg > 100 THEN 'Heavy' WHEN weight_kg BETWEEN 50 AND 100 THEN 'Medium'
             WHEN weight_kg < 50 THEN 'Light' ELSE 'Unknown' END AS weight_category
    FROM (
        SELECT 'Star Wars' AS universe, id AS entity_id, name AS entity_name,
            CAST(CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS DECIMAL(24,6)) AS height_cm,
            CAST(CASE WHEN regexp_full_match(mass, '[0-9]+') THEN TRY_CAST(mass AS BIGINT) END AS DECIMAL(24,6)) AS weight_kg
        FROM swapi_people
        UNION ALL
        SELECT 'Pokemon', id, name,
            CAST(CAST(CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS DECIMAL(24,6)) * 10 AS DECIMAL(24,6)),
            CAST(CAST(CASE WHEN regexp_full_match(weight, '[0-9]+') THEN TRY_CAST(weight AS BIGINT) END AS DECIMAL(24,6)) * 0.1 AS DECIMAL(24,6))
        FROM pokeapi_pokemon
    )
)
SELECT universe, height_category, COUNT(*) AS entity_count,
    CASE WHEN COUNT(height_cm) > 0 THEN CAST(CAST((CAST(SUM(height_cm) * 1000000 AS HUGEINT) * 20 + COUNT(height_cm) * 1000000) // (COUNT(height_cm) * 2000000) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(24,6)) END AS avg_height_cm,
    MIN(height_cm) AS min_height_cm, MAX(height_cm) AS max_height_cm
FROM obt GROUP BY universe, height_category
