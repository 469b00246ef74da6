-- Days and times that were delivered but are null after staging.
-- uses: stg_schedules
SELECT s.game_id, s.season, 'gameday' AS column_name, s.gameday AS delivered_value
FROM schedules s JOIN stg_schedules p USING (game_id)
WHERE s.gameday IS NOT NULL AND p.gameday IS NULL
UNION ALL
SELECT s.game_id, s.season, 'gametime', s.gametime
FROM schedules s JOIN stg_schedules p USING (game_id)
WHERE s.gametime IS NOT NULL AND p.gametime IS NULL
