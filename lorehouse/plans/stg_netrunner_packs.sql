-- Staged packs: digit-guarded position, size and ffg_id; release date kept as text.
SELECT
    id AS pack_id, code, name, cycle_code,
    CASE WHEN regexp_full_match(position, '[0-9]+') THEN TRY_CAST(position AS BIGINT) END AS position,
    CASE WHEN regexp_full_match(size, '[0-9]+') THEN TRY_CAST(size AS BIGINT) END AS size,
    CASE WHEN regexp_full_match(ffg_id, '[0-9]+') THEN TRY_CAST(ffg_id AS BIGINT) END AS ffg_id,
    date_release AS release_at
FROM netrunner_packs
WHERE code IS NOT NULL
