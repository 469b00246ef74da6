-- Lost fumbles by play type and by whose they were.
SELECT
    play_type,
    count(*) AS lost_fumbles,
    count(*) FILTER (fumbled_1_team = posteam) AS own_fumbles,
    count(*) FILTER (fumbled_1_team <> posteam) AS other_team_fumbles,
    lost_fumbles - own_fumbles - other_team_fumbles AS unknown_fumbles,
    other_team_fumbles / lost_fumbles AS misattributed_share
FROM pbp
WHERE fumble_lost = 1
GROUP BY play_type
