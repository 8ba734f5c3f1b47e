-- Staged starships: numbers that end in a digit; commas and km units stripped first.
WITH s AS (
    SELECT *,
        replace(length, ',', '') AS length_c,
        replace(passengers, ',', '') AS passengers_c,
        rtrim(max_atmosphering_speed, 'km') AS speed_c
    FROM swapi_starships
)
SELECT
    id AS starship_id, name, model, manufacturer, starship_class, crew,
    CASE WHEN regexp_full_match(cost_in_credits, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(cost_in_credits AS DECIMAL(24,6)) END AS cost_in_credits,
    CASE WHEN regexp_full_match(length_c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(length_c AS DECIMAL(24,6)) END AS length,
    CASE WHEN regexp_full_match(speed_c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(speed_c AS DECIMAL(24,6)) END AS max_atmosphering_speed,
    CASE WHEN regexp_full_match(cargo_capacity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(cargo_capacity AS DECIMAL(24,6)) END AS cargo_capacity,
    CASE WHEN regexp_full_match(passengers_c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(passengers_c AS DECIMAL(24,6)) END AS passengers,
    CASE WHEN regexp_full_match(hyperdrive_rating, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(hyperdrive_rating AS DECIMAL(24,6)) END AS hyperdrive_rating,
    CASE WHEN regexp_full_match("MGLT", '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST("MGLT" AS DECIMAL(24,6)) END AS mglt,
    pilots, films
FROM s
