-- Box scores pass through staging whole.
-- uses: raw_player_stats
SELECT * FROM raw_player_stats
