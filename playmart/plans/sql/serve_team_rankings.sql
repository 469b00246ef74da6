-- The latest season's rankings for display: twice before the corrections and once after them.
-- uses: team_rankings, season_list
-- uses: team_rankings as corrected_rankings with stg_pbp=corrected_plays
-- uses: season_list as corrected_seasons with stg_pbp=corrected_plays
SELECT * REPLACE (
    round_even(epa_per_play * 1000, 0) / 1000 AS epa_per_play, round_even(success_rate * 1000, 0) / 1000 AS success_rate
)
FROM (
    SELECT unnest([1, 2]) AS request, * FROM team_rankings WHERE season = (SELECT max(season) FROM season_list)
    UNION ALL
    SELECT 3, * FROM corrected_rankings WHERE season = (SELECT max(season) FROM corrected_seasons)
)
