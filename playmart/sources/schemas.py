"""Declared schemas of the source tables.

Types are declared rather than inferred because several string columns are entirely null in early
seasons and would be inferred as numeric. Column names and order match the sources.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def _parse_fields(ddl: str) -> list[StructField]:
    """Parse a ``name type, ...`` string into fields. ``StructType.fromDDL`` would require an active session."""
    return [
        StructField(name, _TYPES[type_name])
        for name, type_name in map(str.split, ddl.split(","))
    ]


# Play columns used by downstream models.
PLAY = StructType(_parse_fields("""
    game_id string, play_id double, season int, week int, season_type string, posteam string,
    defteam string, home_team string, away_team string, play_type string, down double, ydstogo double,
    yardline_100 double, qtr double, goal_to_go double, drive double, epa double, wpa double,
    qb_epa double, air_epa double, yac_epa double, cpoe double, ep double, success double,
    passer_player_id string, passer_player_name string, passing_yards double, pass_attempt double,
    complete_pass double, incomplete_pass double, interception double, pass_touchdown double,
    air_yards double, yards_after_catch double, sack double, qb_hit double, rusher_player_id string,
    rusher_player_name string, rushing_yards double, rush_attempt double, rush_touchdown double,
    receiver_player_id string, receiver_player_name string, receiving_yards double, yards_gained double,
    touchdown double, first_down double, fumble_lost double, fumbled_1_team string, penalty double,
    two_point_attempt double
"""))

# Play-by-play feed: the PLAY columns, followed by columns kept only in the raw layer.
PBP = StructType(PLAY.fields + _parse_fields("""
    time_of_day timestamp, game_seconds_remaining double, score_differential double, shotgun double,
    lateral_receiver_player_id string, replay_result string, play_desc string
"""))

# A play revision: change metadata, followed by the full updated record.
PBP_REVISIONS = StructType(
    _parse_fields("revision_id bigint, revised_at timestamp, is_deleted boolean")
    + PLAY.fields
)

# One unparsed line from a play-by-play landing file.
PBP_LANDING = StructType(
    _parse_fields("line_id bigint, file_name string, raw_line string")
)

# A player's roster entry for a team and season.
ROSTERS = StructType(_parse_fields("""
    season int, team string, position string, depth_chart_position string, jersey_number int,
    status string, full_name string, first_name string, last_name string, birth_date date,
    height double, weight int, college string, gsis_id string, espn_id string, sportradar_id string,
    yahoo_id string, rotowire_id string, pff_id string, pfr_id string, fantasy_data_id string,
    sleeper_id string, years_exp int, headshot_url string, ngs_position string, week int,
    game_type string, status_description_abbr string, football_name string, esb_id string,
    gsis_it_id string, smart_id string, entry_year int, rookie_year int, draft_club string,
    draft_number int
"""))

# A scheduled game, played or not. The source provides its date and time as strings.
SCHEDULES = StructType(_parse_fields("""
    game_id string, season int, game_type string, week int, gameday string, weekday string,
    gametime string, away_team string, away_score int, home_team string, home_score int,
    location string, result int, total int, overtime int, old_game_id string, gsis string,
    nfl_detail_id string, pfr string, pff string, espn string, ftn string, away_rest int, home_rest int,
    away_moneyline int, home_moneyline int, spread_line double, away_spread_odds int,
    home_spread_odds int, total_line double, under_odds int, over_odds int, div_game int, roof string,
    surface string, temp int, wind int, away_qb_id string, home_qb_id string, away_qb_name string,
    home_qb_name string, away_coach string, home_coach string, referee string, stadium_id string,
    stadium string
"""))

# A player's official box score for one game.
PLAYER_STATS = StructType(_parse_fields("""
    player_id string, player_name string, player_display_name string, position string,
    position_group string, headshot_url string, season int, week int, season_type string,
    game_id string, team string, opponent_team string, completions int, attempts int, passing_yards int,
    passing_tds int, passing_interceptions int, sacks_suffered int, sack_yards_lost int,
    sack_fumbles int, sack_fumbles_lost int, passing_air_yards int, passing_yards_after_catch int,
    passing_first_downs int, passing_epa double, passing_cpoe double, passing_2pt_conversions int,
    pacr double, passing_10 int, passing_16 int, passing_20 int, passing_40 int, carries int,
    rushing_yards int, rushing_tds int, rushing_fumbles int, rushing_fumbles_lost int,
    rushing_first_downs int, rushing_epa double, rushing_2pt_conversions int, rushing_10 int,
    rushing_12 int, rushing_20 int, rushing_40 int, receptions int, targets int, receiving_yards int,
    receiving_tds int, receiving_fumbles int, receiving_fumbles_lost int, receiving_air_yards int,
    receiving_yards_after_catch int, receiving_first_downs int, receiving_epa double,
    receiving_2pt_conversions int, receiving_10 int, receiving_16 int, receiving_20 int,
    receiving_40 int, racr double, target_share double, air_yards_share double, wopr double,
    special_teams_tds int, def_tackles_solo int, def_tackles_with_assist int, def_tackle_assists int,
    def_tackles_for_loss int, def_tackles_for_loss_yards int, def_fumbles_forced int, def_sacks double,
    def_sack_yards double, def_qb_hits int, def_interceptions int, def_interception_yards int,
    def_pass_defended int, def_tds int, def_fumbles int, def_safeties int, def_punt_blocks int,
    def_pat_blocks int, def_fg_blocks int, def_2pt_atts int, def_2pt_made int, misc_yards int,
    fumble_recovery_own int, fumble_recovery_yards_own int, fumble_recovery_opp int,
    fumble_recovery_yards_opp int, fumble_recovery_tds int, penalties int, penalty_yards int,
    fumbles_forced_by_opp int, fumbles_not_forced int, fumbles_out_of_bounds int, fumbles_total int,
    fumbles_lost_total int, punt_returns int, punt_return_yards int, kickoff_returns int,
    kickoff_return_yards int, fg_made int, fg_att int, fg_missed int, fg_blocked int, fg_long int,
    fg_pct double, fg_made_0_19 int, fg_made_20_29 int, fg_made_30_39 int, fg_made_40_49 int,
    fg_made_50_59 int, fg_made_60_ int, fg_missed_0_19 int, fg_missed_20_29 int, fg_missed_30_39 int,
    fg_missed_40_49 int, fg_missed_50_59 int, fg_missed_60_ int, fg_made_list string,
    fg_missed_list string, fg_blocked_list string, fg_made_distance int, fg_missed_distance int,
    fg_blocked_distance int, pat_made int, pat_att int, pat_missed int, pat_blocked int, pat_pct double,
    gwfg_made int, gwfg_att int, gwfg_missed int, gwfg_blocked int, gwfg_distance int, pt_att int,
    pt_blocked int, pt_long int, pt_yards int, pt_inside_20 int, pt_out_of_bounds int, pt_downed int,
    pt_touchback int, pt_fair_caught int, pt_returned int, pt_return_yards int, pt_return_tds int,
    pt_net_yards int, fantasy_points double, fantasy_points_ppr double
"""))

SOURCE_SCHEMAS = {
    "pbp": PBP,
    "player_stats": PLAYER_STATS,
    "rosters": ROSTERS,
    "schedules": SCHEDULES,
    "pbp_revisions": PBP_REVISIONS,
    "pbp_landing": PBP_LANDING,
}

# No staging view uses these columns, so source files may omit them.
OPTIONAL_COLUMNS = frozenset(PBP.names) - frozenset(PLAY.names)

# Source tables ingested by the weekly load.
RAW_TABLES = ("pbp", "player_stats", "rosters", "schedules")
