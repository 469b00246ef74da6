-- The players' summed figures minus the team's.
-- uses: fct_player_game, fct_team_game
SELECT
    team,
    game_id,
    coalesce(p.pass_attempts, 0) - coalesce(t.pass_attempts, 0) AS dropback_gap,
    coalesce(p.carries, 0) - coalesce(t.rush_attempts, 0) AS carry_gap,
    coalesce(p.passing_yards, 0) - coalesce(t.passing_yards, 0) AS passing_yards_gap,
    coalesce(p.rushing_yards, 0) - coalesce(t.rushing_yards, 0) AS rushing_yards_gap
FROM (
    SELECT team, game_id, sum(COLUMNS(['pass_attempts', 'carries', 'passing_yards', 'rushing_yards']))
    FROM fct_player_game WHERE team IS NOT NULL GROUP BY team, game_id
) p
FULL JOIN fct_team_game t USING (team, game_id)
WHERE dropback_gap <> 0 OR carry_gap <> 0 OR passing_yards_gap <> 0 OR rushing_yards_gap <> 0
