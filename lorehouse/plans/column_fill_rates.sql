-- Share of non-NULL values per raw people column.
SELECT 'id' AS column_name, CAST(COUNT(id) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
UNION ALL
SELECT 'name' AS column_name, CAST(COUNT(name) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
UNION ALL
SELECT 'height' AS column_name, CAST(COUNT(height) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
UNION ALL
SELECT 'mass' AS column_name, CAST(COUNT(mass) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
UNION ALL
SELECT 'hair_color' AS column_name, CAST(COUNT(hair_color) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
UNION ALL
SELECT 'skin_color' AS column_name, CAST(COUNT(skin_color) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
UNION ALL
SELECT 'eye_color' AS column_name, CAST(COUNT(eye_color) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
UNION ALL
SELECT 'birth_year' AS column_name, CAST(COUNT(birth_year) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
UNION ALL
SELECT 'gender' AS column_name, CAST(COUNT(gender) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
UNION ALL
SELECT 'homeworld' AS column_name, CAST(COUNT(homeworld) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
UNION ALL
SELECT 'url' AS column_name, CAST(COUNT(url) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
UNION ALL
SELECT 'created' AS column_name, CAST(COUNT(created) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
UNION ALL
SELECT 'edited' AS column_name, CAST(COUNT(edited) AS DOUBLE) / COUNT(*) AS fill_rate FROM swapi_people
