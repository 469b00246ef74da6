-- Null and repeated keys, comparing whole rows.
-- uses: raw_pbp, raw_rosters, raw_player_stats
SELECT
    table_name, game_id, play_id, player_id, season,
    if(has_null, 'null_key', 'repeated') AS problem, row_count, distinct_rows
FROM (
    SELECT
        'pbp' AS table_name, game_id, play_id, game_id IS NULL OR play_id IS NULL AS has_null,
        count(*) AS row_count, count(DISTINCT r) AS distinct_rows
    FROM raw_pbp r GROUP BY game_id, play_id
    UNION ALL BY NAME
    SELECT
        'rosters' AS table_name, gsis_id AS player_id, season, gsis_id IS NULL OR season IS NULL AS has_null,
        count(*) AS row_count, count(DISTINCT r) AS distinct_rows
    FROM raw_rosters r GROUP BY gsis_id, season
    UNION ALL BY NAME
    SELECT
        'player_stats' AS table_name, player_id, game_id, player_id IS NULL OR game_id IS NULL AS has_null,
        count(*) AS row_count, count(DISTINCT r) AS distinct_rows
    FROM raw_player_stats r GROUP BY player_id, game_id
)
WHERE has_null OR row_count > 1
