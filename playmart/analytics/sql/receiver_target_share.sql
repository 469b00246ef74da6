-- Receivers' shares of their team's targets, and their main passers.
-- uses: counted_plays
WITH targets AS (
    SELECT season, posteam AS team, receiver_player_id AS player_id, passer_player_id, epa
    FROM counted_plays
    WHERE season_type = 'REG' AND receiver_player_id IS NOT NULL AND posteam IS NOT NULL
)
SELECT
    season, team, player_id, targets, targets / sum(targets) OVER (PARTITION BY season, team) AS target_share,
    epa_per_target, top_passer_id, top_passer_targets
FROM (SELECT season, team, player_id, count(*) AS targets, avg(epa) AS epa_per_target FROM targets GROUP BY ALL)
LEFT JOIN (
    SELECT DISTINCT ON (season, team, player_id)
        season, team, player_id, passer_player_id AS top_passer_id, count(*) AS top_passer_targets
    FROM targets WHERE passer_player_id IS NOT NULL
    GROUP BY season, team, player_id, passer_player_id
    ORDER BY top_passer_targets DESC, top_passer_id
) USING (season, team, player_id)
