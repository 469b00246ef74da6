-- Each play's latest revision.
-- uses: raw_pbp_revisions
SELECT DISTINCT ON (game_id, play_id) * FROM raw_pbp_revisions ORDER BY revised_at DESC, revision_id DESC
