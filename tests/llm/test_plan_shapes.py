"""Test corpus operators' query plans and serialization, which matter on a cluster but do not show in the results."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from playmart.llm import frames, queries
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.texts import TokenizedTexts
from playmart.sources.scratch import spool
from tests.support import final_plan, settings


@pytest.mark.parametrize("job", [queries.benchmark_contamination, queries.url_verdicts])
def test_plans_have_no_python_udfs_or_cross_joins(spark, odd_corpus, monkeypatch, job):
    plans = []
    monkeypatch.setattr(
        frames,
        "spool",
        lambda df: plans.append(final_plan(df.select("*"))) or spool(df),
    )
    plans.append(final_plan(job(spark, odd_corpus)))
    assert len(plans) > 2 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_drop_near_duplicates_shuffles_each_join_side_once_by_row_key(
    spark, odd_corpus
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = final_plan(
            drop_near_duplicates(frames.read_table(spark, odd_corpus, "documents"))
        )
    assert len(re.findall(r"Exchange hashpartitioning\((?:cast\()?key", plan)) == 2


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['playmart'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(TokenizedTexts),
        cwd=tmp_path,
        check=True,
    )
