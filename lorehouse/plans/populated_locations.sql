-- Top 15 planets by all-digit population.
SELECT id AS planet_id, name, TRY_CAST(population AS DECIMAL(38,0)) AS population
FROM swapi_planets WHERE regexp_full_match(population, '[0-9]+')
ORDER BY TRY_CAST(population AS DECIMAL(38,0)) DESC, id LIMIT 15
