-- Starship count per exact manufacturer text (NULL is a group).
SELECT manufacturer, COUNT(*) AS starship_count FROM swapi_starships GROUP BY manufacturer
