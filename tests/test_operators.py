"""Test ranking, sequence and join operators against brute-force reference implementations."""

import itertools
import random

import pytest
from pyspark.sql.functions import count

from playmart.operators.joins import as_of_join, lookup_join
from playmart.operators.keys import filter_to_key_range
from playmart.operators.ranking import top_ranked, with_rank
from playmart.operators.sequences import find_consecutive_runs, with_next_non_null
from tests.support import (
    assert_same_rows,
    records_by_key,
    final_plan,
    make_dataframe,
    collect_records,
    settings,
)


@pytest.mark.parametrize("descending", [True, False])
def test_rank_matches_brute_force(spark, descending):
    rng = random.Random(1)
    edge_cases = [
        None,
        0.0,
        -0.0,
        1.0,
        1.0 + 2**-52,
        -1.0,
        5e-324,
        -5e-324,
        1e308,
        float("inf"),
        float("-inf"),
    ]
    values = (
        edge_cases * 3
        + [0.25] * 100
        + [rng.gauss(mean, 1) for mean in [0] * 150 + [1500] * 50]
    )
    rows = [
        {"id": n, "league": rng.choice(["a", "b", None]), "value": value}
        for n, value in enumerate(values)
    ]

    def sorts_before(left, right):
        return left is not None and (
            right is None or (left > right if descending else left < right)
        )

    expected = [
        row
        | {
            "rank": 1
            + sum(
                other["league"] == row["league"]
                and sorts_before(other["value"], row["value"])
                for other in rows
            )
        }
        for row in rows
    ]
    df = make_dataframe(spark, "id int, league string, value double", rows)
    assert_same_rows(
        collect_records(
            with_rank(df, ["league"], "value", "rank", descending=descending)
        ),
        expected,
    )


def test_top_ranked_keeps_ties_at_cutoff(spark):
    df = make_dataframe(
        spark,
        "league string, yards int",
        [{"league": "a", "yards": yards} for yards in (9, 7, 7, 7, 3)],
    )
    assert sorted(
        row.place for row in top_ranked(df, ["league"], "yards", "place", 2).collect()
    ) == [1, 2, 2, 2]


@pytest.fixture(scope="module")
def sequence_rows():
    rng = random.Random(2)
    positions = [
        (key, week, n)
        for key in "abc"
        for week in rng.sample(range(20), 8)
        for n in range(rng.choice([1, 1, 2, 9]))
    ]
    return [
        {"key": key, "week": week, "n": n, "team": rng.choice("xxxy")}
        for key, week, n in sorted(positions)
    ]


def test_next_non_null_crosses_bucket_boundaries(spark, sequence_rows):
    rows = [
        row | {"mark": n if n % 11 == 0 else None}
        for n, row in enumerate(sequence_rows)
    ]

    def find_next_non_null(index, column):
        return next(
            (
                row[column]
                for row in rows[index + 1 :]
                if row["key"] == rows[index]["key"] and row[column] is not None
            ),
            None,
        )

    df = make_dataframe(
        spark, "key string, week int, n int, team string, mark int", rows[::-1]
    )
    result_df = with_next_non_null(
        df, ["key"], ["week"], ["n"], {"next_team": "team", "next_mark": "mark"}
    )
    expected = [
        row
        | {
            "next_team": find_next_non_null(i, "team"),
            "next_mark": find_next_non_null(i, "mark"),
        }
        for i, row in enumerate(rows)
    ]
    assert_same_rows(collect_records(result_df), expected)


def test_consecutive_runs_cross_bucket_boundaries(spark, sequence_rows):
    expected = []
    for key, rows in itertools.groupby(sequence_rows, lambda row: row["key"]):
        runs = [
            list(run) for _, run in itertools.groupby(rows, lambda row: row["team"])
        ]
        expected += [
            {
                "key": key,
                "run": run_number,
                "team": run[0]["team"],
                "length": len(run),
                "is_last": run_number == len(runs),
            }
            | {"from": {"week": run[0]["week"]}, "to": {"week": run[-1]["week"]}}
            for run_number, run in enumerate(runs, start=1)
        ]
    df = make_dataframe(
        spark, "key string, week int, n int, team string", sequence_rows[::-1]
    )
    assert_same_rows(
        collect_records(find_consecutive_runs(df, ["key"], ["week"], ["n"], "team")),
        expected,
    )


def test_as_of_join_uses_latest_row_including_nulls(spark):
    history = [
        {"id": "p", "year": 2020, "role": "QB"},
        {"id": "p", "year": 2022},
        {"id": "p", "year": 2023, "role": "TE"},
    ]
    rows = [{"id": "p", "year": year} for year in range(2019, 2025)] + [
        {"id": "q", "year": 2024}
    ]
    joined_df = as_of_join(
        make_dataframe(spark, "id string, year int", rows),
        make_dataframe(spark, "id string, year int, role string", history),
        ["id"],
        "year",
    )
    assert [
        row["role"]
        for _, row in sorted(records_by_key(joined_df, "id", "year").items())
    ] == [None, "QB", "QB", None, "TE", "TE", None]


def test_key_range_filter_preserves_all_matches(spark):
    df = make_dataframe(
        spark,
        "game string",
        [{"game": game} for game in ("a", "b", "c", "d", "e", None)],
    )
    keys_df = make_dataframe(
        spark, "game string", [{"game": game} for game in ("b", "d", None)]
    )
    assert set(records_by_key(filter_to_key_range(df, keys_df), "game")) == {
        "b",
        "c",
        "d",
        None,
    }


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(spark, how):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS key"
    )
    lookup_df = (
        spark.range(1000)
        .selectExpr("nullif(string(id), '1') AS key")
        .groupBy("key")
        .agg(count("*").alias("n"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        "spark.sql.shuffle.partitions": 16,
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in final_plan(
            lookup_join(skewed_df, lookup_df, ["key"], how)
        )
