-- Games, with the day and the time parsed or null.
-- uses: raw_schedules
SELECT * REPLACE (
    if(
        regexp_full_match(trim(gameday, ' '), '\d{4}-\d{2}-\d{2}'),
        try_cast(trim(gameday, ' ') AS DATE),
        NULL
    ) AS gameday,
    if(
        regexp_full_match(trim(gametime, ' '), '([01]?\d|2[0-3])(:[0-5]\d){1,2}'),
        strftime(try_strptime(trim(gametime, ' '), ['%H:%M:%S', '%H:%M']), '%H:%M:%S'),
        NULL
    ) AS gametime
)
FROM raw_schedules
