-- Film and creature totals.
SELECT 'Films' AS category, COUNT(*) AS total FROM swapi_films
UNION ALL
SELECT 'Pokemon', COUNT(*) FROM pokeapi_pokemon
