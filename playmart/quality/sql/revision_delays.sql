-- Distinct corrections by whole weeks between the game and their issue.
-- uses: stg_schedules
SELECT
    r.season,
    floor((epoch(revised_at) - epoch(gameday)) / (7 * 86400))::BIGINT AS weeks_after_game,
    count(DISTINCT revision_id) AS revisions,
    count(DISTINCT game_id) AS games,
    sum(revisions) OVER (PARTITION BY r.season ORDER BY weeks_after_game NULLS LAST)
        / sum(revisions) OVER (PARTITION BY r.season) AS share_so_far
FROM pbp_revisions r LEFT JOIN stg_schedules USING (game_id)
GROUP BY r.season, weeks_after_game
