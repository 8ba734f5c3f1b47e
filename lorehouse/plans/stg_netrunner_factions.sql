-- Staged factions: renamed, all text.
SELECT id AS faction_id, code, name, side_code, is_mini, is_neutral, color
FROM netrunner_factions
WHERE code IS NOT NULL
