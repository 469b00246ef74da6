-- Efficiency by the position on the latest roster row up to each game's season.
-- uses: regular_player_games
SELECT
    season, position, count(*) AS player_games, count(DISTINCT player_id) AS players,
    sum(g.carries) AS carries, sum(g.targets)::BIGINT AS targets,
    sum(rushing_epa) / nullif(sum(g.carries), 0) AS epa_per_carry,
    sum(receiving_epa) / nullif(sum(g.targets), 0) AS epa_per_target
FROM (
    SELECT *, (
        SELECT position FROM rosters r
        WHERE r.gsis_id = f.player_id AND r.season <= f.season
        ORDER BY r.season DESC, r.week DESC NULLS LAST, r.team NULLS LAST, r.position NULLS LAST
        LIMIT 1
    ) AS position
    FROM regular_player_games f
) g
GROUP BY season, position
