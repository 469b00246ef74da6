-- Each rating against the same passer's next season.
-- uses: qb_efficiency
WITH ratings AS (
    UNPIVOT qb_efficiency ON epa_per_dropback, cpoe, completion_pct INTO NAME metric VALUE rating
), pairs AS (
    SELECT metric, a.rating AS x, b.rating AS y
    FROM ratings a JOIN ratings b USING (player_id, metric)
    WHERE b.season = a.season + 1
)
SELECT metric, n, if(fits, r, NULL) AS correlation, if(fits, b, NULL) AS slope, if(fits, a, NULL) AS intercept
FROM (
    SELECT
        metric, count(x) AS n, n >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS fits,
        corr(y, x) AS r, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM (VALUES ('epa_per_dropback'), ('cpoe'), ('completion_pct')) metrics(metric) LEFT JOIN pairs USING (metric)
    GROUP BY metric
)
