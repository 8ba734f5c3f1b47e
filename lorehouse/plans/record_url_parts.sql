-- Host and path of each landed record URL.
WITH u AS (SELECT url, regexp_replace(url, '^https?://', '') AS rest FROM api_records)
SELECT url,
    split_part(rest, '/', 1) AS url_host,
    CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/') + 1) ELSE '' END AS url_path
FROM u
