-- Names that several players bear in a season.
-- uses: fct_player_game
SELECT
    season, player_name, count(DISTINCT player_id) AS players,
    string_agg(DISTINCT player_id, ',' ORDER BY player_id) AS player_ids, count(*) AS player_games
FROM fct_player_game
WHERE player_name IS NOT NULL
GROUP BY season, player_name
HAVING players > 1
