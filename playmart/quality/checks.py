"""Data quality check types, and helpers for running them in a single query.

A check returns its violating rows and passes when there are none. Nulls fail only ``not_null``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from playmart.operators.joins import lookup_join
from playmart.operators.keys import distinct_keys, drop_null_keys

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A constraint that the rows of ``model`` must satisfy."""

    model: str

    @property
    @abstractmethod
    def name(self) -> str:
        """The check's name in reports, unique within its model."""

    @property
    @abstractmethod
    def columns(self) -> tuple[str, ...]:
        """The columns that the check reads."""

    @property
    def tables(self) -> tuple[str, ...]:
        """The names of the tables that the check reads."""
        return (self.model,)

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the rows or keys that violate the constraint."""

    def failures(self, tables: Tables) -> DataFrame:
        """Return a single row with the violation count."""
        return self.violations(tables).agg(count("*").alias("failures"))


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check. All row-level checks on a model share one scan."""

    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for rows that violate the constraint."""

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.model].filter(self.offends())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    @property
    def name(self) -> str:
        return f"not_null:{self.column}"

    def offends(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the column contains only the listed values, using exact matching."""

    values: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"accepted:{self.column}"

    def offends(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class BoundCheck(RowCheck):
    """Base class for checks that a numeric column stays within bounds."""

    @abstractmethod
    def broken_bound(self) -> Column:
        """Return the bound that a row's value violates, or null if there is none."""

    def offends(self) -> Column:
        return isnotnull(self.broken_bound())


@dataclass(frozen=True)
class InRange(BoundCheck):
    """Check that the column is between ``low`` and ``high``, inclusive."""

    low: float
    high: float

    @property
    def name(self) -> str:
        return f"range:{self.column}"

    def broken_bound(self) -> Column:
        value = col(self.column)
        return when(value < self.low, self.low).when(value > self.high, self.high)


@dataclass(frozen=True)
class AtMost(BoundCheck):
    """Check that the column does not exceed the ``limit`` column in the same row."""

    limit: str

    @property
    def name(self) -> str:
        return f"at_most:{self.column}"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.column, self.limit

    def broken_bound(self) -> Column:
        return expr(f"if(`{self.column}` > `{self.limit}`, `{self.limit}`, NULL)")


@dataclass(frozen=True)
class Unique(Check):
    """Check that the key is unique. Violations are the duplicate keys, with their ``row_count``."""

    key: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"unique:{self.key[0] if len(self.key) == 1 else 'grain'}"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key

    def violations(self, tables: Tables) -> DataFrame:
        grouped = drop_null_keys(tables[self.model], *self.key).groupBy(*self.key)
        return grouped.agg(count("*").alias("row_count")).filter("row_count > 1")


@dataclass(frozen=True)
class ForeignKey(Check):
    """Check that every value in the column exists in the column of the same name in ``parent``."""

    column: str
    parent: str

    @property
    def name(self) -> str:
        return f"references:{self.column}"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def tables(self) -> tuple[str, ...]:
        return self.model, self.parent

    def violations(self, tables: Tables) -> DataFrame:
        return self._orphans(tables[self.model], tables)

    def failures(self, tables: Tables) -> DataFrame:
        key_counts = tables[self.model].groupBy(self.column).count()
        return self._orphans(key_counts, tables).selectExpr(
            "coalesce(sum(count), 0) AS failures"
        )

    def _orphans(self, df: DataFrame, tables: Tables) -> DataFrame:
        parent_keys = distinct_keys([tables[self.parent]], self.column)
        return lookup_join(
            drop_null_keys(df, self.column), parent_keys, [self.column], "anti"
        )


def run_checks(tables: Tables, checks: Iterable[Check]) -> DataFrame:
    """Return one result row per check, with ``model``, ``check_name``, ``failures`` and ``passed``.

    All checks are branches of one query, so a failing check does not stop the others. Multiple branches
    scan the same table, so pass stored or pinned tables to avoid recomputing expensive plans.
    """
    row_checks: dict[str, list[RowCheck]] = {}
    failure_counts = []
    for check in checks:
        if isinstance(check, RowCheck):
            row_checks.setdefault(check.model, []).append(check)
        else:
            failure_counts.append(
                check.failures(tables).select(*_label_columns(check), "failures")
            )
    failure_counts += [
        _count_violations(tables[model], model_checks)
        for model, model_checks in row_checks.items()
    ]
    return reduce(DataFrame.unionByName, failure_counts).withColumn(
        "passed", expr("failures = 0")
    )


def audit(
    model: str, df: DataFrame, checks: Iterable[Check]
) -> tuple[int, tuple[str, ...]]:
    """Return a table's row count and the names of its failed checks, using a single query."""
    count_check = _RowCount(model, "*")
    counts = dict(
        run_checks({model: df}, [count_check, *checks])
        .select("check_name", "failures")
        .collect()
    )
    return counts.pop(count_check.name), tuple(
        sorted(name for name, failures in counts.items() if failures)
    )


class _RowCount(RowCheck):
    """A pseudo-check that counts all rows in the scan shared by the row-level checks."""

    name = "rows"

    def offends(self) -> Column:
        return lit(True)


def _label_columns(check: Check) -> list[Column]:
    return [lit(check.model).alias("model"), lit(check.name).alias("check_name")]


def _count_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    results = [
        struct(*_label_columns(check), count_if(check.offends()).alias("failures"))
        for check in checks
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
