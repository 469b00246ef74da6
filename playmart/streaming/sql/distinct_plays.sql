-- Staged plays without exact copies.
-- uses: stg_pbp
SELECT DISTINCT * FROM stg_pbp
