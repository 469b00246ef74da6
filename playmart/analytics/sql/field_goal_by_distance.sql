-- Kicks by season and five-yard band.
SELECT
    season, item::INT // 5 * 5 AS from_yards,
    count(*) FILTER (result = 'made') AS made,
    count(*) FILTER (result = 'missed') AS missed,
    count(*) FILTER (result = 'blocked') AS blocked,
    made / count(*) AS make_rate
FROM (
    SELECT season, result, trim(unnest(string_split(kicks, ';')), ' ') AS item
    FROM (
        SELECT
            season, unnest(['made', 'missed', 'blocked']) AS result,
            unnest([fg_made_list, fg_missed_list, fg_blocked_list]) AS kicks
        FROM player_stats
    )
)
WHERE regexp_full_match(item, '[0-9]{1,3}')
GROUP BY season, from_yards
