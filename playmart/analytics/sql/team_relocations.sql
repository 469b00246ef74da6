-- Codes whose roster collapses as another springs up with most of their remaining players.
WITH listings AS (
    SELECT DISTINCT ON (gsis_id, season) gsis_id, season, team
    FROM rosters
    WHERE gsis_id IS NOT NULL AND team IS NOT NULL
    ORDER BY week DESC NULLS LAST, team
), moves AS (
    SELECT
        b.season, a.team AS old_team, b.team AS new_team, count(*) AS carried_players,
        carried_players / sum(carried_players) OVER (PARTITION BY b.season, a.team) AS carried_share
    FROM listings a JOIN listings b ON b.gsis_id = a.gsis_id AND b.season = a.season + 1
    GROUP BY b.season, a.team, b.team
)
SELECT * FROM moves m
WHERE carried_share > 0.5
    AND 4 * (SELECT count(*) FROM listings l WHERE l.team = old_team AND l.season = m.season)
        < (SELECT count(*) FROM listings l WHERE l.team = old_team AND l.season = m.season - 1)
    AND 4 * (SELECT count(*) FROM listings l WHERE l.team = new_team AND l.season = m.season - 1)
        < (SELECT count(*) FROM listings l WHERE l.team = new_team AND l.season = m.season)
