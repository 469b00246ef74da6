-- Every drive with a pass or a run.
-- uses: counted_plays, scrimmage_plays
SELECT game_id, posteam AS team, drive, plays, yards, total_epa, start_yardline, outcome
FROM (
    SELECT
        game_id, posteam, drive, count(*) AS plays, sum(yards_gained) AS yards, sum(epa) AS total_epa,
        first(yardline_100 ORDER BY play_id, yardline_100 DESC NULLS LAST) AS start_yardline
    FROM scrimmage_plays GROUP BY ALL
)
JOIN (
    SELECT game_id, posteam, drive, ['touchdown', 'turnover', 'field_goal', 'punt', 'other'][min(
        CASE
            WHEN pass_touchdown = 1 OR rush_touchdown = 1 THEN 1
            WHEN interception = 1 OR fumble_lost = 1 AND fumbled_1_team = posteam THEN 2
            WHEN play_type = 'field_goal' THEN 3
            WHEN play_type = 'punt' THEN 4
            ELSE 5
        END
    )] AS outcome
    FROM counted_plays GROUP BY game_id, posteam, drive
) USING (game_id, posteam, drive)
