"""Test column expressions against hand-computed values."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, lit

from playmart.functions.aggregates import (
    max_columns,
    argmax_label,
    ratio_of_sums,
    weighted_mean,
    sum_if,
)
from playmart.functions.dates import as_date, as_time, kickoff_of, season_of, utc_hour
from playmart.functions.display import display_round, format_label
from playmart.functions.student_t import critical_t, two_sided_p_value
from tests.support import make_dataframe, collect_records


def evaluate(spark, function, dtype, values):
    df = make_dataframe(spark, f"value {dtype}", [{"value": value} for value in values])
    return dict(
        zip(
            values,
            (
                row["result"]
                for row in collect_records(
                    df.select(function(col("value")).alias("result"))
                )
            ),
        )
    )


def test_only_valid_iso_dates_are_parsed(spark):
    expected = {
        "2024-11-03": datetime.date(2024, 11, 3),
        " 2024-02-29  ": datetime.date(2024, 2, 29),
    }
    invalid_dates = [
        "2023-02-29",
        "2024-11-31",
        "2024-1-03",
        "2024-11-03\n",
        "2024-11-03 13:00",
        "0000-01-01",
        "2024",
        "TBD",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_dates)
    assert evaluate(spark, as_date, "string", expected) == expected


def test_times_are_normalized_or_null(spark):
    expected = {
        "9:30": "09:30:00",
        "13:00": "13:00:00",
        " 13:00:30 ": "13:00:30",
        "0:00": "00:00:00",
        "23:59:59": "23:59:59",
    }
    expected |= dict.fromkeys(
        [
            "24:00",
            "9:60",
            "9:30:60",
            "9:3",
            "009:30",
            "13:00\n",
            "13:00:",
            "TBD",
            "",
            None,
        ]
    )
    assert evaluate(spark, as_time, "string", expected) == expected


def test_kickoff_is_thursday_after_first_monday_of_september(spark):
    def get_kickoff_date(year):
        days = (datetime.date(year, 9, day) for day in range(1, 8))
        return next(day for day in days if day.weekday() == 0) + datetime.timedelta(
            days=3
        )

    expected = {year: get_kickoff_date(year) for year in range(2000, 2040)}
    assert evaluate(spark, kickoff_of, "int", expected) == expected


def test_season_rolls_over_on_kickoff_day(spark):
    season_by_date = {
        (2024, 9, 4): 2023,
        (2024, 9, 5): 2024,
        (2025, 2, 9): 2024,
        (2025, 9, 3): 2024,
        (2025, 9, 4): 2025,
    }
    expected = {
        datetime.date(*day): season for day, season in season_by_date.items()
    } | {None: None}
    assert evaluate(spark, season_of, "date", expected) == expected


def test_utc_hour_ignores_session_time_zone(spark):
    timestamps = [
        (2024, 9, 8, 17, 0, 0),
        (2024, 9, 8, 17, 59, 59, 999999),
        (1969, 12, 31, 23, 10),
    ]
    expected = {
        datetime.datetime(*timestamp, tzinfo=datetime.UTC): datetime.datetime(
            *timestamp[:4], tzinfo=datetime.UTC
        )
        for timestamp in timestamps
    }
    assert evaluate(spark, utc_hour, "timestamp", expected) == expected


def test_display_round_rounds_half_to_even(spark):
    expected = {
        0.0625: 0.062,
        0.1875: 0.188,
        -0.0625: -0.062,
        0.5015: 0.501,
        None: None,
    }
    assert (
        evaluate(spark, lambda value: display_round(value, 3), "double", expected)
        == expected
    )


def test_format_label_propagates_nulls(spark):
    expected = {3.05e-7: "3.05e-07", 2.5e-120: "2.50e-120", None: None}
    assert (
        evaluate(spark, lambda value: format_label("%.2e", value), "double", expected)
        == expected
    )


@pytest.mark.parametrize(
    ("freedom", "tail"),
    [
        (1, lambda t: 2 / math.pi * math.atan2(1, abs(t))),
        (2, lambda t: 2 / (math.sqrt(2 + t * t) * (math.sqrt(2 + t * t) + abs(t)))),
    ],
)
def test_p_values_match_closed_forms(spark, freedom, tail):
    expected = {t: tail(t) for t in (0.0, 0.01, -1.5, 12.0, 1e6, 1e140)}
    actual = evaluate(
        spark, lambda t: two_sided_p_value(t, lit(freedom)), "double", expected
    )
    assert actual == pytest.approx(expected, rel=1e-10, abs=0)


def test_p_values_converge_to_normal_for_large_degrees_of_freedom(spark):
    expected = {t: math.erfc(t / math.sqrt(2)) for t in (0.5, 2.0, 10.0)}
    actual = evaluate(
        spark, lambda t: two_sided_p_value(t, lit(3_000_000_000)), "double", expected
    )
    assert actual == pytest.approx(expected, rel=1e-5, abs=0)


def test_small_p_value_does_not_round_to_zero(spark):
    t = math.sqrt(382 * 0.273 / 0.727)
    assert evaluate(spark, lambda t: two_sided_p_value(t, lit(382)), "double", [t])[
        t
    ] == pytest.approx(2.77e-28, rel=2e-3, abs=0)


def test_critical_values_match_t_table(spark):
    expected = {1: 12.7062047362, 3: 3.1824463053, 30: 2.0422724563}
    actual = evaluate(spark, lambda dof: critical_t(0.95, dof), "int", [0, *expected])
    assert actual.pop(0) is None
    assert actual == pytest.approx(expected, rel=1e-9)


def test_aggregates_handle_nulls_as_documented(spark):
    games = make_dataframe(
        spark,
        "name string, cpoe double, dropbacks double, nothing double",
        [
            {"name": "B", "cpoe": 10.0, "dropbacks": 30.0, "nothing": 0.0},
            {"name": "a", "dropbacks": 10.0},
        ],
    )
    actual = games.agg(
        *max_columns("name"),
        weighted_mean("cpoe", "dropbacks"),
        ratio_of_sums("cpoe", "dropbacks"),
        ratio_of_sums("cpoe", "nothing"),
        sum_if(col("dropbacks") > 99, "dropbacks"),
    ).first()
    assert tuple(actual) == ("a", 7.5, 0.25, None, None)


def test_argmax_label_breaks_ties_and_orders_nulls_last(spark):
    groups = {
        "greatest": [("B", 2), ("A", 1)],
        "tie": [("C", 2), (None, 2), ("B", 2)],
        "null amount": [("A", None), ("B", -5)],
        "null label wins": [(None, 3), ("B", 2)],
    }
    rows = [
        {"kind": kind, "team": team, "amount": amount}
        for kind, pairs in groups.items()
        for team, amount in pairs
    ]
    actual = (
        make_dataframe(spark, "kind string, team string, amount int", rows)
        .groupBy("kind")
        .agg(argmax_label("team", "amount"))
    )
    assert dict(actual.collect()) == {
        "greatest": "B",
        "tie": "B",
        "null amount": "B",
        "null label wins": None,
    }
