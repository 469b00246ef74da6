-- Team-seasons split at week 9, with the value of the line at each.
-- uses: season_halves, split_week_sweep
SELECT
    team, season, early_games, late_games, x AS early_epa, y AS late_epa, in_fit,
    if(in_fit, intercept + slope * x, NULL) AS fitted_late_epa, y - fitted_late_epa AS residual
FROM season_halves JOIN split_week_sweep USING (split_week)
WHERE split_week = 9
