-- The line of late on early efficiency for every split week.
-- uses: season_halves
SELECT split_week, n, if(fits, b, NULL) AS slope, if(fits, a, NULL) AS intercept, if(fits, r2, NULL) AS r_squared
FROM (
    SELECT
        split_week, count(x) AS n, n >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS fits,
        regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_r2(y, x) AS r2
    FROM (SELECT range::INT AS split_week FROM range(3, 16))
    LEFT JOIN (SELECT * FROM season_halves WHERE in_fit) USING (split_week)
    GROUP BY split_week
)
