-- One row per offense and game, over scrimmage plays.
-- uses: scrimmage_plays
SELECT
    posteam AS team,
    game_id,
    max(season) AS season,
    max(week) AS week,
    max(season_type) AS season_type,
    max(defteam) AS opponent,
    max(home_team) AS home_team,
    max(away_team) AS away_team,
    count(*) AS plays,
    sum(yards_gained) AS total_yards,
    sum(pass_attempt) AS pass_attempts,
    sum(complete_pass) AS completions,
    sum(passing_yards) AS passing_yards,
    sum(rush_attempt) AS rush_attempts,
    sum(rushing_yards) AS rushing_yards,
    sum(interception) + sum(if(fumbled_1_team = posteam, fumble_lost, 0)) AS turnovers,
    sum(touchdown) AS touchdowns,
    sum(first_down) AS first_downs,
    sum(epa) AS total_epa,
    avg(epa) AS epa_per_play,
    sum(epa) FILTER (WHERE pass_attempt = 1) AS pass_epa,
    sum(epa) FILTER (WHERE rush_attempt = 1) AS rush_epa,
    avg(success) AS success_rate
FROM scrimmage_plays
GROUP BY posteam, game_id
