-- Row counts of starships and vehicles.
SELECT 'Starships' AS craft_type, COUNT(*) AS craft_count FROM swapi_starships
UNION ALL
SELECT 'Vehicles', COUNT(*) FROM swapi_vehicles
