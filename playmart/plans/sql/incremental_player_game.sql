-- An incremental update must equal a full rebuild from the corrected plays.
-- uses: fct_player_game as rebuilt with stg_pbp=corrected_plays
SELECT *, game_id IN (SELECT game_id FROM pbp_revisions) AS refreshed FROM rebuilt
