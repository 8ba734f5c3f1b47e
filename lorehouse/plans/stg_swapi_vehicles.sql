-- Staged vehicles: text of digits, commas and dots, commas removed, as decimal.
SELECT
    id AS vehicle_id, name, model, manufacturer, vehicle_class,
    CASE WHEN regexp_full_match(cost_in_credits, '[0-9,.]+') THEN TRY_CAST(replace(cost_in_credits, ',', '') AS DECIMAL(24,6)) END AS cost_in_credits,
    CASE WHEN regexp_full_match(length, '[0-9,.]+') THEN TRY_CAST(replace(length, ',', '') AS DECIMAL(24,6)) END AS length,
    CASE WHEN regexp_full_match(max_atmosphering_speed, '[0-9,.]+') THEN TRY_CAST(replace(max_atmosphering_speed, ',', '') AS DECIMAL(24,6)) END AS max_atmosphering_speed,
    CASE WHEN regexp_full_match(cargo_capacity, '[0-9,.]+') THEN TRY_CAST(replace(cargo_capacity, ',', '') AS DECIMAL(24,6)) END AS cargo_capacity,
    CASE WHEN regexp_full_match(passengers, '[0-9,.]+') THEN TRY_CAST(replace(passengers, ',', '') AS DECIMAL(24,6)) END AS passengers,
    CASE WHEN regexp_full_match(crew, '[0-9,.]+') THEN TRY_CAST(replace(crew, ',', '') AS DECIMAL(24,6)) END AS crew,
    pilots, films
FROM swapi_vehicles
