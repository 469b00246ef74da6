-- Offenses ranked within each season.
-- uses: regular_team_games
SELECT
    season, team, epa / plays AS epa_per_play, successes / plays AS success_rate, games,
    rank() OVER (PARTITION BY season ORDER BY epa / plays DESC NULLS LAST)::INT AS season_rank
FROM (
    SELECT
        season, team, count(*) AS games,
        sum(total_epa) AS epa, sum(plays * success_rate) AS successes, sum(plays) AS plays
    FROM regular_team_games GROUP BY season, team
)
