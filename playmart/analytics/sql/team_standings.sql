-- Regular-season records and the mean record of the opponents.
WITH sides AS (
    SELECT
        season, unnest([home_team, away_team]) AS team, unnest([away_team, home_team]) AS opponent,
        unnest([home_score, away_score]) AS scored, unnest([away_score, home_score]) AS allowed
    FROM schedules
    WHERE game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL
), records AS (
    SELECT
        season, team,
        count(*) FILTER (scored > allowed) AS wins,
        count(*) FILTER (scored < allowed) AS losses,
        count(*) FILTER (scored = allowed) AS ties,
        sum(scored)::BIGINT AS points_for, sum(allowed)::BIGINT AS points_against,
        avg((1 + sign(scored - allowed)) / 2) AS win_pct
    FROM sides GROUP BY season, team
)
SELECT r.*, avg(o.win_pct) AS opponent_win_pct
FROM records r
JOIN sides s ON s.season = r.season AND s.team = r.team
JOIN records o ON o.season = s.season AND o.team = s.opponent
GROUP BY ALL
