-- Season and game types that are not allowed.
SELECT
    table_name, column_name, bad_value,
    count(*) AS row_count, count(DISTINCT game_id) AS games, min(season) AS first_season, max(season) AS last_season
FROM (
    SELECT 'pbp' AS table_name, 'season_type' AS column_name, season_type AS bad_value, game_id, season
    FROM pbp WHERE season_type NOT IN ('REG', 'POST')
    UNION ALL
    SELECT 'pbp_revisions', 'season_type', season_type, game_id, season
    FROM pbp_revisions WHERE season_type NOT IN ('REG', 'POST')
    UNION ALL
    SELECT 'schedules', 'game_type', game_type, game_id, season
    FROM schedules WHERE game_type NOT IN ('REG', 'WC', 'DIV', 'CON', 'SB')
)
GROUP BY ALL
