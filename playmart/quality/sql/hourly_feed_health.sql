-- The feed's rows and their faults per UTC hour.
-- uses: raw_pbp
WITH known AS (SELECT gsis_id FROM rosters WHERE gsis_id IS NOT NULL)
SELECT
    to_timestamp(floor(epoch(time_of_day) / 3600) * 3600) AS hour_start,
    count(*) AS row_count,
    count(*) FILTER (play_type IN ('pass', 'run') AND epa IS NULL) AS unrated_plays,
    count(*) FILTER (game_id NOT IN (SELECT game_id FROM schedules)) AS unscheduled_rows,
    count(*) FILTER (
        passer_player_id IS NOT NULL AND passer_player_id NOT IN (FROM known)
        OR rusher_player_id IS NOT NULL AND rusher_player_id NOT IN (FROM known)
        OR receiver_player_id IS NOT NULL AND receiver_player_id NOT IN (FROM known)
    ) AS unknown_player_rows
FROM raw_pbp
WHERE time_of_day IS NOT NULL
GROUP BY hour_start
