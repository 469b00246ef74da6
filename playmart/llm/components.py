"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from playmart.llm.frames import materialize
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import release


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration attaches every node to its smallest neighbour, compresses the paths and contracts each tree to
    its root. Every two iterations at least halve the number of nodes that still have edges. Only aggregations and
    joins are used, so a giant component is distributed across tasks like any other rows.
    """
    root_mappings = []
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        roots = _compress_paths(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        root_mappings.append(roots)
        contracted = _canonicalize_edges(
            _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
        )
        release(edges)
        edges = contracted

    components = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for roots in reversed(root_mappings):
        merged = materialize(
            _replace_with_roots(roots, "root", components).unionByName(components)
        )
        release(roots, components)
        components = merged
    return components.select("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    return materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots. ``moved`` flags the rows that had a match in ``roots``."""
    joined = lookup_join(
        df, roots.select(col("node").alias(column), col("root").alias("next")), [column]
    )
    return joined.withColumns(
        {column: coalesce("next", column), "moved": isnotnull("next")}
    ).drop("next")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root using pointer jumping. Each iteration halves the depth."""
    parents = materialize(parents)
    while True:
        previous = parents
        parents = materialize(_replace_with_roots(parents, "root", parents))
        release(previous)
        if parents.filter("moved").isEmpty():
            return parents
