-- Every passer's regular season, straight from plays.
-- uses: counted_plays
SELECT
    season,
    passer_player_id AS player_id,
    max(passer_player_name) AS player_name,
    sum(pass_attempt) AS dropbacks,
    sum(sack) AS sacks,
    dropbacks - sacks AS attempts,
    sum(complete_pass) AS completions,
    sum(epa) AS passing_epa,
    avg(cpoe) AS cpoe,
    passing_epa / nullif(dropbacks, 0) AS epa_per_dropback,
    100 * completions / nullif(attempts, 0) AS completion_pct
FROM counted_plays
WHERE passer_player_id IS NOT NULL AND season_type = 'REG'
GROUP BY season, passer_player_id
