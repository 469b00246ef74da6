-- Passes and runs of a known offense.
-- uses: counted_plays
SELECT * FROM counted_plays WHERE play_type IN ('pass', 'run') AND posteam IS NOT NULL
