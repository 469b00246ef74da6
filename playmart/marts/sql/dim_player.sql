-- Each player's most recent roster row.
-- uses: stg_rosters
SELECT DISTINCT ON (gsis_id)
    gsis_id AS player_id, full_name AS player_name, position, birth_date, college, height, weight,
    entry_year, rookie_year, draft_club, draft_number
FROM stg_rosters
WHERE gsis_id IS NOT NULL
ORDER BY
    season DESC, week DESC, team,
    full_name, position, birth_date, college, height, weight, entry_year, rookie_year, draft_club, draft_number
