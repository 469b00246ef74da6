-- Each played game beside both offenses' rows.
-- uses: fct_team_game
SELECT
    s.game_id, s.season, s.week, s.home_team, s.away_team, home_score - away_score AS home_margin,
    h.epa_per_play AS home_epa_per_play, a.epa_per_play AS away_epa_per_play,
    h.turnovers AS home_turnovers, a.turnovers AS away_turnovers,
    CASE WHEN h.epa_per_play <> a.epa_per_play AND home_margin <> 0
        THEN (h.epa_per_play > a.epa_per_play) = (home_margin > 0)
    END AS efficient_side_won
FROM schedules s
LEFT JOIN fct_team_game h ON h.game_id = s.game_id AND h.team = s.home_team
LEFT JOIN fct_team_game a ON a.game_id = s.game_id AND a.team = s.away_team
WHERE home_margin IS NOT NULL
