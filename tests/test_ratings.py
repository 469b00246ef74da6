"""Test iterative rating algorithms against direct reference solutions."""

import collections
import itertools
import math

import numpy as np
import pytest

from playmart.analytics import queries, ratings
from playmart.definitions import load_sql_definition
from playmart.operators.markov import success_probability
from tests.leagues import rush
from tests.support import assert_same_rows, make_dataframe, collect_records, sql_records


def scrimmage_plays(source_dir):
    return sql_records(load_sql_definition("scrimmage_plays"), source_dir)


def ridge_in_numpy(plays, penalty=100):
    eligible_plays = [
        play
        for play in plays
        if play["season_type"] == "REG" and None not in (play["defteam"], play["epa"])
    ]
    expected = []
    for season in {play["season"] for play in eligible_plays}:
        rows = [play for play in eligible_plays if play["season"] == season]
        teams = sorted({play[side] for play in rows for side in ("posteam", "defteam")})
        design = np.array(
            [
                [
                    play[side] == team
                    for side in ("posteam", "defteam")
                    for team in teams
                ]
                for play in rows
            ],
            float,
        )
        epa = np.array([play["epa"] for play in rows])
        solution = np.linalg.solve(
            design.T @ design + penalty * np.eye(2 * len(teams)),
            design.T @ (epa - epa.mean()),
        )
        for n, team in enumerate(teams):
            row = {"season": season, "team": team, "league_epa": float(epa.mean())}
            for side, index in (("offense", n), ("defense", n + len(teams))):
                row |= {
                    side: float(solution[index]),
                    f"{side}_plays": int(design[:, index].sum()),
                }
            expected.append(row)
    return expected


def test_adjusted_ratings_match_ridge_regression(spark, source_dir):
    assert_same_rows(
        collect_records(queries.opponent_adjusted_epa(spark, source_dir)),
        ridge_in_numpy(scrimmage_plays(source_dir)),
    )


def test_solves_all_seasons_despite_different_convergence_rates(spark):
    matchups = [
        (2022, "A", "B", 1.0, 5),
        (2023, "A", "B", 0.5, 90),
        (2023, "B", "A", -1.0, 40),
    ]
    matchups += [
        (2024, "A", "B", 0.5, 300),
        (2024, "A", "C", 0.25, 60),
        (2024, "C", "B", -1.0, 70),
    ]
    plays = [
        rush("R", season=season, posteam=a, defteam=b, epa=epa)
        for season, a, b, epa, n in matchups
        for _ in range(n)
    ]
    assert_same_rows(
        collect_records(
            ratings.compute_opponent_adjusted_epa(make_dataframe(spark, "pbp", plays))
        ),
        ridge_in_numpy(plays),
    )


def test_infinite_epa_raises_arithmetic_error(spark):
    with pytest.raises(ArithmeticError, match="2024"):
        ratings.compute_opponent_adjusted_epa(
            make_dataframe(spark, "pbp", [rush("R", epa=math.inf)])
        )


def elo_in_python(schedules):
    def get_season_week(game):
        return game["season"], game["week"]

    games = [
        g
        for g in schedules
        if None not in (g["home_score"], g["away_score"])
        and g["home_team"] != g["away_team"]
    ]
    rating = collections.defaultdict(lambda: 1500.0)
    expected = []
    for (season, week), week_games in itertools.groupby(
        sorted(games, key=get_season_week), get_season_week
    ):
        residuals_by_team = collections.defaultdict(list)
        for game, (side, opponent_side) in itertools.product(
            week_games, [("home", "away"), ("away", "home")]
        ):
            outcome = (
                1 + np.sign(game[f"{side}_score"] - game[f"{opponent_side}_score"])
            ) / 2
            rating_diff = (
                rating[game[f"{opponent_side}_team"]] - rating[game[f"{side}_team"]]
            )
            residuals_by_team[game[f"{side}_team"]].append(
                outcome - 1 / (1 + 10 ** (rating_diff / 400))
            )
        for team, residuals in residuals_by_team.items():
            row = {
                "team": team,
                "season": season,
                "week": week,
                "games": len(residuals),
                "rating_before": rating[team],
            }
            rating[team] += 20 * float(np.mean(residuals))
            expected.append(row | {"rating_after": rating[team]})
    return expected


def test_elo_ratings_match_python_reference(spark, source_dir):
    assert_same_rows(
        collect_records(queries.team_elo_ratings(spark, source_dir)),
        elo_in_python(sql_records("FROM schedules", source_dir)),
    )


def test_elo_ratings_carry_over_across_seasons_and_multi_game_weeks(spark):
    matchups_by_week = {
        (2023, 21): ["AB"],
        (2023, 22): ["CA"],
        (2024, -1): ["AB", "AC", "AB", "DD", "DE"],
        (2024, 1): ["BF"],
        (2024, 2): ["FC"],
    }
    games = [
        {"game_id": f"{season}_{week}_{n}", "season": season, "week": week}
        | {
            "home_team": home,
            "away_team": away,
            "home_score": 20,
            "away_score": 10 * ((week + n) % 4),
        }
        for (season, week), matchups in matchups_by_week.items()
        for n, (home, away) in enumerate(matchups)
    ]
    assert_same_rows(
        collect_records(
            ratings.compute_elo_ratings(make_dataframe(spark, "schedules", games))
        ),
        elo_in_python(games),
    )


def test_touchdown_probabilities_solve_empirical_markov_chain(spark, source_dir):
    steps_by_drive = collections.defaultdict(set)
    touchdown_drives = set()
    for play in scrimmage_plays(source_dir):
        drive = play["game_id"], play["posteam"], play["drive"]
        step = play["play_id"], play["down"], play["ydstogo"], play["yardline_100"]
        if None not in drive + step:
            steps_by_drive[drive].add(step)
        if 1 in (play["pass_touchdown"], play["rush_touchdown"]):
            touchdown_drives.add(drive)
    transitions = collections.defaultdict(list)
    for drive, steps in steps_by_drive.items():
        states = [
            (down, min(distance, 15.0), math.ceil(yardline / 10))
            for _, down, distance, yardline in sorted(steps)
        ]
        for state, next_state in zip(states, [*states[1:], drive in touchdown_drives]):
            transitions[state].append(next_state)

    actual = {
        tuple(row)[:3]: row
        for row in queries.drive_touchdown_probability(spark, source_dir).collect()
    }
    td_probs = {True: 1, False: 0} | {
        state: row.td_probability for state, row in actual.items()
    }
    assert actual.keys() == transitions.keys()
    for state, next_state in transitions.items():
        assert actual[state].visits == len(next_state)
        assert td_probs[state] == pytest.approx(
            np.mean([td_probs[target] for target in next_state]), abs=1e-12
        )


def make_transitions_df(spark, transitions):
    rows = [
        {"state": {"n": n}, "next_state": next_n and {"n": next_n}, "success": success}
        for n, next_n, success in transitions
    ]
    return make_dataframe(
        spark, "state struct<n: int>, next_state struct<n: int>, success boolean", rows
    )


def test_chain_with_high_self_loop_probability_is_solved_exactly(spark):
    transitions = (
        [(1, 2, None)] * 3
        + [(1, None, False)]
        + [(2, 2, True)] * 999
        + [(2, None, True)]
    )
    assert_same_rows(
        collect_records(success_probability(make_transitions_df(spark, transitions))),
        [
            {"state": {"n": 1}, "visits": 4, "probability": 0.75},
            {"state": {"n": 2}, "visits": 1000, "probability": 1.0},
        ],
    )


def test_large_symmetric_random_walk_success_is_proportional_to_start_state(spark):
    goal = 5000
    transitions = [
        (n, next_n % goal or None, next_n == goal)
        for n in range(1, goal)
        for next_n in (n - 1, n + 1)
    ]
    expected = [
        {"state": {"n": n}, "visits": 2, "probability": n / goal}
        for n in range(1, goal)
    ]
    assert_same_rows(
        collect_records(success_probability(make_transitions_df(spark, transitions))),
        expected,
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.opponent_adjusted_epa,
        queries.team_elo_ratings,
        queries.drive_touchdown_probability,
    ],
)
def test_empty_input_returns_no_ratings(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
