-- The season in progress on each game day. Kickoff is the Thursday among the 4th to the 10th of September.
-- uses: stg_schedules
WITH kickoffs AS (
    SELECT y::INT AS season_in_progress, make_date(y, 9, d) AS kickoff_date
    FROM (SELECT y, unnest(range(4, 11)) AS d FROM range(1, 10000) years(y))
    WHERE isodow(kickoff_date) = 4
)
SELECT game_id, season, gameday, season_in_progress, kickoff_date, season_in_progress = season AS agrees
FROM stg_schedules ASOF LEFT JOIN kickoffs ON gameday >= kickoff_date
