-- Plays without a revision, and the winning versions that are not withdrawals.
-- uses: stg_pbp, winning_revisions
SELECT * FROM stg_pbp ANTI JOIN winning_revisions USING (game_id, play_id)
UNION ALL
SELECT * EXCLUDE (revision_id, revised_at, is_deleted) FROM winning_revisions WHERE NOT is_deleted
