-- The passer ranking with figures for display.
-- uses: qb_efficiency
SELECT * EXCLUDE (team_games) REPLACE (
    round_even(epa_per_dropback * 1000, 0) / 1000 AS epa_per_dropback,
    round_even(cpoe * 1000, 0) / 1000 AS cpoe,
    round_even(completion_pct * 10, 0) / 10 AS completion_pct
)
FROM qb_efficiency
