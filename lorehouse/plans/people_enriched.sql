-- People with lower-cased colours and gender (default 'unknown') and a force-user flag.
SELECT id AS people_id, name,
    lower(coalesce(hair_color, 'unknown')) AS hair_color, lower(coalesce(skin_color, 'unknown')) AS skin_color,
    lower(coalesce(eye_color, 'unknown')) AS eye_color, birth_year, lower(coalesce(gender, 'unknown')) AS gender,
    homeworld AS homeworld_id, CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS BIGINT) END AS height, CASE WHEN regexp_full_match(mass, '[0-9]+') THEN TRY_CAST(mass AS BIGINT) END AS mass,
    coalesce(lower(name) IN ('luke skywalker', 'darth vader', 'obi-wan kenobi', 'yoda', 'emperor palpatine', 'count dooku', 'qui-gon jinn', 'mace windu', 'rey', 'kylo ren', 'anakin skywalker', 'leia organa', 'ahsoka tano', 'darth maul'), false) AS force_sensitive,
    TRY_CAST(created AS TIMESTAMPTZ) AS created, TRY_CAST(edited AS TIMESTAMPTZ) AS edited
FROM swapi_people
