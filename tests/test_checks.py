"""Test passing and failing cases for each type of data quality check."""

import pytest

from playmart.quality.checks import (
    AcceptedValues,
    AtMost,
    ForeignKey,
    InRange,
    NotNull,
    Unique,
    run_checks,
)
from playmart.quality.queries import run_data_checks
from playmart.quality.suite import find_check
from tests.support import records_by_key, make_dataframe

COLUMNS = ("player", "game", "kind", "rate", "made", "tried")
ROWS = [
    ("p", "g1", "REG", 0.0, 2, 2),
    ("p", "g1", "reg", 1.0, 3, 2),
    ("p", "g1", None, 1.5, 3, None),
    ("stranger", "g1", "REG ", -0.1, None, 1),
    ("stranger", "g2", "POST", None, 0, 1),
    (None, "g2", "REG", 0.5, 0, 1),
]
FAILURES = {
    NotNull("fact", "player"): 1,
    NotNull("fact", "game"): 0,
    AcceptedValues("fact", "kind", ("REG", "POST")): 2,
    InRange("fact", "rate", 0, 1): 2,
    AtMost("fact", "made", "tried"): 1,
    Unique("fact", ("player", "game")): 1,
    Unique("fact", ("player",)): 2,
    Unique("players", ("player",)): 0,
    ForeignKey("fact", "player", "players"): 2,
    ForeignKey("players", "player", "fact"): 0,
}


@pytest.fixture(scope="module")
def tables(spark):
    schema = "player string, game string, kind string, rate double, made int, tried int"
    return {
        "fact": make_dataframe(
            spark, schema, [dict(zip(COLUMNS, row)) for row in ROWS]
        ),
        "players": make_dataframe(spark, "player string", [{"player": "p"}, {}, {}]),
    }


def test_run_checks_reports_failure_count_per_check(tables):
    results = records_by_key(run_checks(tables, FAILURES), "model", "check_name")
    assert {key: (row["failures"], row["passed"]) for key, row in results.items()} == {
        (check.model, check.name): (failures, failures == 0)
        for check, failures in FAILURES.items()
    }


def test_violation_rows_match_failure_counts(tables):
    assert {check: check.violations(tables).count() for check in FAILURES} == FAILURES


def test_clean_data_passes_all_21_checks(spark, tidy_dir):
    assert [row.passed for row in run_data_checks(spark, tidy_dir).collect()] == [
        True
    ] * 21


def test_find_check_looks_up_by_reported_name():
    assert find_check("fct_player_game", "at_most:receptions") == AtMost(
        "fct_player_game", "receptions", "targets"
    )
    with pytest.raises(LookupError):
        find_check("dim_team", "range:team")
