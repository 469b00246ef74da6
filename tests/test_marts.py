"""Test fact tables, dimensions and leaderboards on small, hand-verifiable datasets."""

import pytest

from playmart.analytics import early_late, passers, teams
from playmart.marts.dimensions import dim_player, dim_team
from playmart.marts.player_game import fct_player_game
from playmart.marts.team_game import fct_team_game
from tests.leagues import play, rush, pass_play
from tests.support import records_by_key, make_dataframe, collect_records


def completion_stats(yards):
    return {"complete_pass": 1.0} | dict.fromkeys(
        ("yards_gained", "passing_yards", "receiving_yards"), yards
    )


def rushing_stats(yards):
    return dict.fromkeys(("yards_gained", "rushing_yards"), yards)


NINE_PLAYS = [
    pass_play("Q", "W", **completion_stats(10.0), epa=1.0, cpoe=20.0, success=1.0),
    pass_play(
        "Q", sack=1.0, yards_gained=-7.0, epa=-1.5, success=0.0, two_point_attempt=None
    ),
    pass_play(
        "Q", "R", interception=1.0, yards_gained=0.0, epa=-3.0, cpoe=-40.0, success=0.0
    ),
    rush(
        "R",
        **rushing_stats(5.0),
        fumble_lost=1.0,
        fumbled_1_team="AAA",
        epa=-2.0,
        success=0.0,
    ),
    rush("Q", **rushing_stats(3.0), fumble_lost=1.0, fumbled_1_team="BBB"),
    pass_play(
        "Q", "W", **completion_stats(2.0), epa=1.0, success=1.0, two_point_attempt=1.0
    ),
    rush("Q", **rushing_stats(-1.0), play_type="qb_kneel", epa=-0.5, success=0.0),
    play(
        play_type="punt",
        fumble_lost=1.0,
        fumbled_1_team="BBB",
        yards_gained=0.0,
        epa=4.0,
        success=1.0,
    ),
    play(play_type="no_play", posteam=None),
]


def get_metrics(row, *columns):
    return tuple(row[column] for column in columns)


def test_team_fact_counts_scrimmage_plays_and_own_turnovers(spark):
    (game,) = collect_records(fct_team_game(make_dataframe(spark, "pbp", NINE_PLAYS)))
    assert get_metrics(
        game, "plays", "total_yards", "pass_attempts", "rush_attempts", "turnovers"
    ) == (5, 11, 3, 2, 2)
    assert get_metrics(
        game, "total_epa", "epa_per_play", "pass_epa", "rush_epa", "success_rate"
    ) == (-5.5, -1.375, -3.5, -2, 0.25)


def test_season_efficiency_denominator_includes_null_epa_plays(spark):
    (team,) = collect_records(
        teams.team_rankings(
            fct_team_game(make_dataframe(spark, "pbp", NINE_PLAYS)), 2024
        )
    )
    assert team["epa_per_play"] == -1.1


def test_player_metrics_are_null_for_roles_without_plays(spark):
    players = records_by_key(
        fct_player_game(make_dataframe(spark, "pbp", NINE_PLAYS)), "player_id"
    )
    columns = (
        "pass_attempts",
        "sacks",
        "cpoe",
        "carries",
        "rushing_yards",
        "targets",
        "receptions",
        "receiving_yards",
    )
    assert {player: get_metrics(row, *columns) for player, row in players.items()} == {
        "Q": (3, 1, -10, 2, 2, None, None, None),
        "R": (None, None, None, 1, 5, 1, 0, None),
        "W": (None, None, None, None, None, 1, 1, 10),
    }


def test_context_columns_are_coalesced_in_role_order(spark):
    plays = [
        pass_play("X", passer_player_name="A.X", week=None),
        rush("X", rusher_player_name="Z.X", week=2),
        pass_play("Q", "X", week=3),
    ]
    assert get_metrics(
        records_by_key(
            fct_player_game(make_dataframe(spark, "pbp", plays)), "player_id"
        )["X"],
        "player_name",
        "week",
    ) == ("A.X", 2)


def test_player_dimension_takes_all_attributes_from_one_roster_row(spark):
    roster_entries = [
        (2023, 18, "AAA", "QB", "Old"),
        (2024, None, "AAA", "RB", "Old"),
        (2024, 3, "CCC", "TE", "Old"),
        (2024, 3, "BBB", "WR", None),
    ]
    rows = [
        dict(zip(("season", "week", "team", "position", "college"), entry), gsis_id="P")
        for entry in roster_entries
    ]
    (player,) = collect_records(
        dim_player(make_dataframe(spark, "rosters", [*rows, {"season": 2025}]))
    )
    assert get_metrics(player, "player_id", "position", "college") == ("P", "WR", None)


def test_team_dimension_unions_offenses_from_both_facts_and_excludes_opponent_only_teams(
    spark,
):
    plays_df = make_dataframe(
        spark,
        "pbp",
        [
            play(play_type="run"),
            rush("K", posteam="CCC", play_type="qb_kneel"),
            rush("N", posteam=None),
        ],
    )
    assert set(
        records_by_key(
            dim_team(fct_player_game(plays_df), fct_team_game(plays_df)), "team"
        )
    ) == {"AAA", "CCC"}


@pytest.fixture(scope="module")
def leaderboard(spark):
    def make_games(season, team, count):
        return [
            rush("back", season=season, posteam=team, game_id=f"{season}{team}{n}")
            for n in range(count)
        ]

    def make_passes(season, team, passer, count, **overrides):
        return [
            pass_play(
                passer,
                season=season,
                posteam=team,
                game_id=f"{season}{team}0",
                epa=1.0,
                **overrides,
            )
        ] * count

    plays = (
        make_games(2024, "AAA", 2)
        + make_games(2024, "BBB", 3)
        + make_games(2023, "AAA", 3)
        + make_games(2022, "AAA", 1)
    )
    plays += make_passes(
        2024, "AAA", "enough", 28, passer_player_name="J.Twin"
    ) + make_passes(2024, "AAA", "twin", 28, passer_player_name="J.Twin")
    plays += make_passes(2024, "AAA", "short", 27) + make_passes(
        2024, "AAA", "short", 5, sack=1.0
    )
    plays += make_passes(2024, "AAA", "traded", 20) + make_passes(
        2024, "BBB", "traded", 10
    )
    plays += make_passes(2024, "BBB", "runner", 42) + [
        rush("runner", game_id="2024AAA0")
    ]
    plays += make_passes(2024, "AAA", "sacked", 1, sack=1.0) + make_passes(
        2023, "AAA", "enough", 42
    )
    plays = make_dataframe(spark, "pbp", plays)
    return passers.rank_qb_efficiency(fct_player_game(plays), fct_team_game(plays))


def test_passers_qualify_when_official_attempts_meet_primary_team_threshold(
    leaderboard,
):
    rows = records_by_key(leaderboard.filter("season = 2024"), "player_id")
    assert {
        player: get_metrics(row, "team", "attempts", "games", "season_rank")
        for player, row in rows.items()
    } == {
        "enough": ("AAA", 28, 1, 1),
        "twin": ("AAA", 28, 1, 1),
        "traded": ("AAA", 30, 2, 1),
        "runner": ("BBB", 42, 2, 1),
    }


def test_threshold_label_shows_single_value_range_or_no_qualifiers(spark, leaderboard):
    seasons_df = make_dataframe(
        spark, "season int", [{"season": season} for season in (2022, 2023, 2024)]
    )
    assert dict(
        passers.compute_qualifying_threshold(leaderboard, seasons_df)
        .select("season", "label")
        .collect()
    ) == {
        2022: "no qualifying passers yet",
        2023: "42 attempts through 3 games",
        2024: "28-42 attempts through 2-3 games",
    }


def test_fit_requires_three_games_in_each_season_half(spark):
    weeks = {"AAA": range(7, 13), "BBB": range(7, 12)}
    plays = [
        rush("R", posteam=team, game_id=f"G{week}", week=week, epa=1.0)
        for team in weeks
        for week in weeks[team]
    ]
    halves = records_by_key(
        early_late.aggregate_season_halves(
            fct_team_game(make_dataframe(spark, "pbp", plays))
        ),
        "team",
    )
    assert {
        team: get_metrics(row, "early_games", "late_games", "in_fit")
        for team, row in halves.items()
    } == {
        "AAA": (3, 3, True),
        "BBB": (3, 2, False),
    }
