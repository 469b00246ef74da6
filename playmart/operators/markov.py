"""Success probabilities of an absorbing Markov chain, estimated from transition counts.

The expensive step, counting transitions, is a regular aggregation. Its output size depends on the number of
states rather than on the input size, so a single task solves the chain exactly by sparse Gaussian elimination.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from playmart.functions.aggregates import alias_expressions

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def success_probability(transitions: DataFrame) -> DataFrame:
    """Return each ``state`` with its number of ``visits`` and its ``probability`` of ending in success.

    ``transitions`` has one row per observed transition: ``state``, ``next_state`` (null for a terminal
    transition) and ``success`` (the outcome of a terminal transition). States are structs without nulls.
    """
    transition_counts = transitions.groupBy("state", "next_state").agg(
        *alias_expressions(
            moves="count(*)", successes="count_if(next_state IS NULL AND success)"
        )
    )
    labelled = transition_counts.selectExpr(
        "to_json(state) AS label",
        "to_json(next_state) AS next_label",
        "moves",
        "successes",
    )
    solved = labelled.groupBy().applyInPandas(
        _solve_chain, "label string, visits bigint, probability double"
    )
    return solved.select(
        from_json("label", transition_counts.schema["state"].dataType).alias("state"),
        "visits",
        "probability",
    )


def _solve_chain(chain: pd.DataFrame) -> pd.DataFrame:
    """Solve for each state's success probability by forward elimination and back substitution.

    States with the fewest distinct transitions are eliminated first to limit fill-in.
    """
    states = chain.groupby("label").agg(
        ways=("moves", "size"), visits=("moves", "sum"), successes=("successes", "sum")
    )
    states = states.sort_values("ways", kind="stable")
    failure_idx = len(states)
    success_idx = len(states) + 1
    source = states.index.get_indexer(chain["label"])
    target = states.index.get_indexer(chain["next_label"])
    target[target < 0] = failure_idx
    non_success_counts = (chain["moves"] - chain["successes"]).to_numpy(float)

    reduced_rows = []
    for state, row_indices in sorted(chain.groupby(source).indices.items()):
        weights = np.bincount(
            target[row_indices], non_success_counts[row_indices], success_idx + 1
        )
        weights[success_idx] = states["successes"].iloc[state]
        while (pivot := np.argmax(weights > 0)) < state:
            successors, transition_probs = reduced_rows[pivot]
            weights[successors] += weights[pivot] * transition_probs
            weights[pivot] = 0
        # Drop self-loops, which do not affect absorption probabilities.
        weights[state] = 0
        successors = np.flatnonzero(weights)
        reduced_rows.append((successors, weights[successors] / weights.sum()))

    probability = np.append(np.zeros(success_idx), 1.0)
    for state, (successors, transition_probs) in reversed(
        list(enumerate(reduced_rows))
    ):
        probability[state] = min(transition_probs @ probability[successors], 1.0)
    return (
        states[["visits"]].assign(probability=probability[:failure_idx]).reset_index()
    )
