-- People whose homeworld is set but is no existing planet id.
SELECT id, homeworld
FROM swapi_people
WHERE homeworld IS NOT NULL
  AND (TRY_CAST(homeworld AS BIGINT) IS NULL OR TRY_CAST(homeworld AS BIGINT) NOT IN (SELECT id FROM swapi_planets))
