-- Defenses ranked within each season.
-- uses: regular_team_games
SELECT *, rank() OVER (PARTITION BY season ORDER BY epa_allowed NULLS LAST)::INT AS season_rank
FROM (
    SELECT
        season, opponent AS team, count(*) AS games, sum(g.plays)::BIGINT AS plays,
        sum(total_epa) / sum(g.plays) AS epa_allowed, sum(g.plays * success_rate) / sum(g.plays) AS success_allowed,
        sum(turnovers) AS takeaways
    FROM regular_team_games g WHERE opponent IS NOT NULL GROUP BY season, opponent
)
