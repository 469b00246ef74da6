-- Efficiency for every combination of four dimensions, per season.
-- uses: scrimmage_plays
SELECT
    season, team, down, distance, zone, count(*) AS plays, avg((play_type = 'pass')::INT) AS pass_rate,
    avg(epa) AS epa_per_play, avg(success) AS success_rate
FROM (
    SELECT
        season, play_type, epa, success,
        posteam AS team,
        CASE down WHEN 1 THEN '1' WHEN 2 THEN '2' WHEN 3 THEN '3' WHEN 4 THEN '4' ELSE 'unknown' END AS down,
        CASE
            WHEN ydstogo IS NULL THEN 'unknown'
            WHEN ydstogo <= 3 THEN 'short'
            WHEN ydstogo <= 7 THEN 'medium'
            ELSE 'long'
        END AS distance,
        CASE WHEN yardline_100 IS NULL THEN 'unknown' WHEN yardline_100 <= 20 THEN 'red' ELSE 'open' END AS zone
    FROM scrimmage_plays
)
GROUP BY season, CUBE (team, down, distance, zone)
