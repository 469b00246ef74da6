-- Late efficiency foreseen by a line through all earlier seasons.
-- uses: season_halves
WITH halves AS (
    SELECT * FROM season_halves WHERE split_week = 9
), lines AS (
    SELECT
        s.season, count(x) AS training_points, training_points >= 3 AND count(DISTINCT x) > 1 AS fits,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM (SELECT DISTINCT season FROM halves) s LEFT JOIN halves h ON h.season < s.season AND h.in_fit
    GROUP BY s.season
)
SELECT
    team, season, training_points, x AS early_epa, if(fits, intercept + slope * x, NULL) AS forecast,
    if(in_fit, y, NULL) AS late_epa, late_epa - forecast AS forecast_error
FROM halves JOIN lines USING (season)
WHERE early_games >= 3 AND x IS NOT NULL
