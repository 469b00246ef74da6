"""Conjugate gradient solver for sparse, symmetric, positive definite linear systems, one per group.

All groups are solved together across the cluster, with one join and aggregate per iteration. The solver uses
a Jacobi (diagonal) preconditioner and the variant of Chronopoulos and Gear (1989), which needs a single
reduction per iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, lit, zeroifnull

from playmart.functions.aggregates import alias_expressions, sum_columns
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import release, spool


def solve_symmetric(
    entries: DataFrame, group_col: str, *, tolerance: float
) -> DataFrame:
    """Return the ``solution`` for each ``row`` of each group, with all absolute residuals within ``tolerance``.

    ``entries`` has ``row`` and ``column`` labels, a ``coefficient`` and a ``target``. Coefficients are
    summed per matrix cell, and targets are summed per row to form the right-hand side. ``group_col``
    should have low cardinality, such as season.
    """
    matrix = spool(
        entries.groupBy(group_col, "row", "column").agg(
            *sum_columns("coefficient", "target")
        )
    )
    state = materialized_state = spool(
        matrix.groupBy(group_col, "row")
        .agg(
            *alias_expressions(
                diagonal="sum(if(row = column, coefficient, 0))", residual="sum(target)"
            )
        )
        .select("*", *alias_expressions(solution="0d", direction="0d", image="0d"))
    )
    prev_scalars: dict = {}
    while True:
        preconditioned_residual = state.selectExpr(
            group_col, "row AS column", "residual / diagonal AS probe"
        )
        products = lookup_join(
            matrix, preconditioned_residual, [group_col, "column"]
        ).groupBy(group_col, "row")
        state = spool(
            state.join(
                products.agg(*alias_expressions(product="sum(coefficient * probe)")),
                [group_col, "row"],
            )
        )
        release(materialized_state)
        materialized_state = state
        group_stats = state.groupBy(group_col).agg(
            *alias_expressions(
                worst="max(abs(residual))",
                energy="sum(residual * residual / diagonal)",
                curvature="sum(product * residual / diagonal)",
            )
        )
        unconverged = [
            stats for stats in group_stats.collect() if not stats.worst <= tolerance
        ]
        if not unconverged:
            release(matrix)
            return state.select(group_col, "row", "solution")

        map_entries = []
        for key, _, rho, curvature in unconverged:
            prev_rho, prev_alpha = prev_scalars.get(key, (float("inf"), 1.0))
            beta = rho / prev_rho
            alpha = rho / (curvature - beta * rho / prev_alpha)
            if not 0 < alpha < math.inf:
                raise ArithmeticError(
                    f"the equations of {group_col} {key} are not finite and positive definite"
                )
            prev_scalars[key] = rho, alpha
            map_entries += [lit(key), lit([alpha, beta])]
        # Unlike a numeric literal, a map is not inlined by codegen, so every iteration reuses the generated code.
        step_params = create_map(map_entries)[col(group_col)]
        state = (
            state.withColumns(
                {
                    "step": zeroifnull(step_params[0]),
                    "momentum": zeroifnull(step_params[1]),
                }
            )
            .withColumn("direction", expr("residual / diagonal + momentum * direction"))
            .withColumn("image", expr("product + momentum * image"))
            .withColumn("solution", expr("solution + step * direction"))
            .withColumn("residual", expr("residual - step * image"))
            .drop("step", "momentum", "product")
        )
