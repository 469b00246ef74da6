-- The player-game fact before the corrections against a full rebuild after them.
-- uses: fct_player_game
-- uses: fct_player_game as restated with stg_pbp=corrected_plays
SELECT
    player_id,
    game_id,
    CASE WHEN o.game_id IS NULL THEN 'added' WHEN n.game_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(n.pass_attempts, 0) - coalesce(o.pass_attempts, 0) AS pass_attempts_delta,
    coalesce(n.passing_yards, 0) - coalesce(o.passing_yards, 0) AS passing_yards_delta,
    coalesce(n.carries, 0) - coalesce(o.carries, 0) AS carries_delta,
    coalesce(n.rushing_yards, 0) - coalesce(o.rushing_yards, 0) AS rushing_yards_delta,
    coalesce(n.targets, 0) - coalesce(o.targets, 0) AS targets_delta,
    coalesce(n.receiving_yards, 0) - coalesce(o.receiving_yards, 0) AS receiving_yards_delta
FROM fct_player_game o FULL JOIN restated n USING (player_id, game_id)
WHERE (o.game_id, o.pass_attempts, o.passing_yards, o.carries, o.rushing_yards, o.targets, o.receiving_yards)
    IS DISTINCT FROM
    (n.game_id, n.pass_attempts, n.passing_yards, n.carries, n.rushing_yards, n.targets, n.receiving_yards)
