-- What a gated build makes of each model, from the results that its checks would have.
-- uses: run_data_checks, stg_player_stats, stg_rosters
WITH blockers AS (
    SELECT model FROM run_data_checks WHERE NOT passed AND check_name NOT LIKE 'references:%'
), models(model, new_rows, built_on) AS (
    SELECT 'stg_pbp', count(*), []::VARCHAR[] FROM stg_pbp
    UNION ALL SELECT 'stg_player_stats', count(*), [] FROM stg_player_stats
    UNION ALL SELECT 'stg_rosters', count(*), [] FROM stg_rosters
    UNION ALL SELECT 'stg_schedules', count(*), [] FROM stg_schedules
    UNION ALL SELECT 'fct_player_game', count(*), ['stg_pbp'] FROM fct_player_game
    UNION ALL SELECT 'fct_team_game', count(*), ['stg_pbp'] FROM fct_team_game
    UNION ALL SELECT 'dim_player', count(*), ['stg_rosters'] FROM dim_player
    UNION ALL SELECT 'dim_team', count(*), ['stg_pbp', 'fct_player_game', 'fct_team_game'] FROM dim_team
), rebuilt AS (
    SELECT * FROM models m WHERE NOT EXISTS (SELECT 1 FROM blockers b WHERE list_contains(m.built_on, b.model))
), failures AS (
    SELECT model, count(*) AS n
    FROM run_data_checks SEMI JOIN rebuilt USING (model)
    WHERE NOT passed AND (check_name <> 'references:team' OR 'dim_team' IN (SELECT model FROM rebuilt))
    GROUP BY model
)
SELECT *, bool_and(status = 'built') OVER () AS run_ok
FROM (
    SELECT
        model,
        CASE WHEN r.new_rows IS NULL THEN 'skipped' WHEN n > 0 THEN 'failed' ELSE 'built' END AS status,
        coalesce(n, 0)::INT AS failed_checks,
        r.new_rows AS row_count
    FROM models LEFT JOIN rebuilt r USING (model) LEFT JOIN failures USING (model)
)
