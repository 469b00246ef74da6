-- A team's efficiency over its earlier games of the season.
-- uses: fct_team_game
SELECT
    team, game_id, season, week,
    count(*) OVER so_far AS prior_games, sum(total_epa) OVER so_far / sum(plays) OVER so_far AS prior_epa,
    count(*) OVER lately AS recent_games, sum(total_epa) OVER lately / sum(plays) OVER lately AS recent_epa
FROM fct_team_game
WHERE week IS NOT NULL
WINDOW
    so_far AS (PARTITION BY team, season ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    lately AS (PARTITION BY team, season ORDER BY week RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING)
