-- Seasons in which a column that is filled elsewhere has no value.
-- uses: raw_pbp, raw_player_stats, raw_rosters, raw_schedules
WITH filled AS (
    UNPIVOT (
        SELECT 'pbp' AS _table, season AS _season, count(*) AS _rows, count(COLUMNS(*))
        FROM raw_pbp GROUP BY _season
        UNION ALL BY NAME
        SELECT 'player_stats' AS _table, season AS _season, count(*) AS _rows, count(COLUMNS(*))
        FROM raw_player_stats GROUP BY _season
        UNION ALL BY NAME
        SELECT 'rosters' AS _table, season AS _season, count(*) AS _rows, count(COLUMNS(*))
        FROM raw_rosters GROUP BY _season
        UNION ALL BY NAME
        SELECT 'schedules' AS _table, season AS _season, count(*) AS _rows, count(COLUMNS(*))
        FROM raw_schedules GROUP BY _season
    ) ON COLUMNS(* EXCLUDE (_table, _season, _rows)) INTO NAME column_name VALUE n
)
SELECT
    gap._table AS table_name, column_name, gap._season AS season, gap._rows AS season_rows,
    min(other._season) AS first_filled_season, count(*) AS filled_seasons
FROM filled gap JOIN filled other USING (_table, column_name)
WHERE gap.n = 0 AND other.n > 0
GROUP BY ALL
