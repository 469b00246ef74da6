-- Players' seasons with running career totals.
-- uses: regular_player_games, dim_player
SELECT *, (sum(games) OVER career)::BIGINT AS career_games, sum(total_epa) OVER career AS career_epa
FROM (
    SELECT
        player_id, season, d.player_name AS full_name, position, count(*) AS games,
        sum(pass_attempts) AS pass_attempts, sum(passing_yards) AS passing_yards,
        sum(carries) AS carries, sum(rushing_yards) AS rushing_yards,
        sum(targets)::BIGINT AS targets, sum(receptions) AS receptions, sum(receiving_yards) AS receiving_yards,
        sum(list_sum([0, passing_epa, rushing_epa, receiving_epa])) AS total_epa
    FROM regular_player_games LEFT JOIN dim_player d USING (player_id)
    GROUP BY player_id, season, d.player_name, position
)
WINDOW career AS (PARTITION BY player_id ORDER BY season)
