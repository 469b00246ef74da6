-- Plays that count towards statistics: all but conversion tries.
-- uses: stg_pbp
SELECT * FROM stg_pbp WHERE two_point_attempt IS NULL OR two_point_attempt = 0
