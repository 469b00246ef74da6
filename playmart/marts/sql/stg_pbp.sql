-- Plays without the columns that stay in the raw layer.
-- uses: raw_pbp
SELECT * EXCLUDE (
    time_of_day, game_seconds_remaining, score_differential, shotgun,
    lateral_receiver_player_id, replay_result, play_desc
)
FROM raw_pbp
