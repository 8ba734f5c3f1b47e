-- New and cumulative cards per faction and release date; cards without a date come last.
WITH released AS (
    SELECT code, min(try_cast(date_release AS DATE)) FILTER (regexp_full_match(date_release, '\d{4}-\d{2}-\d{2}')) AS release_date
    FROM netrunner_packs GROUP BY code
), new AS (
    SELECT c.faction_code, r.release_date, count(*) AS new_cards
    FROM netrunner_cards c LEFT JOIN released r ON r.code = c.pack_code GROUP BY ALL
)
SELECT a.faction_code, a.release_date, a.new_cards, CAST(sum(b.new_cards) AS BIGINT) AS total_cards
FROM new a JOIN new b ON b.faction_code IS NOT DISTINCT FROM a.faction_code
    AND (a.release_date IS NULL OR b.release_date <= a.release_date)
GROUP BY ALL
