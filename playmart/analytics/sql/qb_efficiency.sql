-- Qualified passers ranked within each season.
-- uses: regular_player_games, regular_team_games
WITH games AS (
    SELECT *, sum(pass_attempts) OVER stint - sum(sacks) OVER stint AS attempts_for_team
    FROM regular_player_games
    WINDOW stint AS (PARTITION BY season, player_id, team)
), seasons AS (
    SELECT
        season,
        player_id,
        max(player_name) AS player_name,
        first(team ORDER BY attempts_for_team DESC NULLS LAST, team NULLS LAST) AS team,
        sum(pass_attempts) AS dropbacks,
        dropbacks - sum(sacks) AS attempts,
        sum(passing_epa) / dropbacks AS epa_per_dropback,
        sum(pass_attempts * cpoe) / dropbacks AS cpoe,
        100 * sum(completions) / nullif(attempts, 0) AS completion_pct,
        count(*) AS games
    FROM games
    GROUP BY season, player_id
)
SELECT *, rank() OVER (PARTITION BY season ORDER BY epa_per_dropback DESC NULLS LAST)::INT AS season_rank
FROM (
    SELECT
        season, player_id, player_name, team, epa_per_dropback, cpoe, completion_pct, attempts, dropbacks, games,
        (SELECT count(*) FROM regular_team_games t WHERE t.season = s.season AND t.team = s.team) AS team_games
    FROM seasons s
)
WHERE dropbacks > 0 AND team_games > 0 AND attempts >= 14 * team_games
