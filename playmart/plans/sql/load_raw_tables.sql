-- Rows and null cells per table and season, for a load on the eve of the 2025 kickoff.
-- uses: raw_pbp, raw_player_stats, raw_rosters, raw_schedules
SELECT table_name, _season AS season, count(*) AS row_count, sum(list_sum(gaps))::BIGINT AS null_cells
FROM (
    SELECT 'pbp' AS table_name, _season, [*COLUMNS('^gap_')] AS gaps
    FROM (SELECT season AS _season, (COLUMNS(*) IS NULL)::INT AS "gap_\0" FROM raw_pbp)
    UNION ALL
    SELECT 'player_stats', _season, [*COLUMNS('^gap_')]
    FROM (SELECT season AS _season, (COLUMNS(*) IS NULL)::INT AS "gap_\0" FROM raw_player_stats)
    UNION ALL
    SELECT 'rosters', _season, [*COLUMNS('^gap_')]
    FROM (SELECT season AS _season, (COLUMNS(*) IS NULL)::INT AS "gap_\0" FROM raw_rosters)
    UNION ALL
    SELECT 'schedules', _season, [*COLUMNS('^gap_')]
    FROM (SELECT season AS _season, (COLUMNS(*) IS NULL)::INT AS "gap_\0" FROM raw_schedules)
)
WHERE _season BETWEEN 2014 AND 2024
GROUP BY ALL
