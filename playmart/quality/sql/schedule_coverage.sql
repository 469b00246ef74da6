-- Every known game and what it lacks.
SELECT
    game_id,
    coalesce(s.season, p.season, b.season) AS season,
    coalesce(p.n, 0) AS play_rows,
    coalesce(b.n, 0) AS box_score_rows,
    CASE
        WHEN s.game_id IS NULL THEN 'unscheduled'
        WHEN home_score IS NULL OR away_score IS NULL THEN 'not_played'
        WHEN p.n IS NULL THEN 'missing_plays'
        WHEN b.n IS NULL THEN 'missing_box_scores'
        ELSE 'complete'
    END AS status
FROM schedules s
FULL JOIN (SELECT game_id, max(season) AS season, count(*) AS n FROM pbp GROUP BY game_id) p USING (game_id)
FULL JOIN (SELECT game_id, max(season) AS season, count(*) AS n FROM player_stats GROUP BY game_id) b USING (game_id)
WHERE game_id IS NOT NULL
