"""Count text units, such as words or byte contexts, across a corpus, and sum per-unit values for each text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from playmart.functions.aggregates import sum_columns
from playmart.llm import ragged
from playmart.llm.frames import materialize, text
from playmart.llm.tasks import map_texts, split_batches
from playmart.operators.joins import lookup_join

# Only units up to this many bytes are broadcast, so a row limit also bounds the broadcast size.
SHORT_UNIT_BYTES = 48
MAX_BROADCAST_UNITS = 500_000

# Above this many buffered rows, a task merges its counts, and flushes them if over half this many remain.
_MAX_BUFFERED_UNITS = 1_500_000


@dataclass(frozen=True)
class UnitSplitter:
    """A function that splits texts into lists of units, and the Spark type of a unit."""

    split: Callable[[pa.Array], pa.ListArray]
    kind: str


def count_units(
    docs: DataFrame, splitter: UnitSplitter, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per distinct ``unit`` in ``docs``.

    Each entry of ``conditions`` adds a column counting the unit's occurrences in the matching rows.
    Tasks pre-aggregate before the shuffle, so frequent units do not cause skew.
    """
    count_columns = list(conditions)

    def sum_by_unit(table: pa.Table) -> pa.Table:
        sums = table.group_by("unit", use_threads=False).aggregate(
            [(name, "sum") for name in count_columns]
        )
        return sums.rename_columns(["unit", *count_columns])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches):
            units, offsets = ragged.from_list_array(splitter.split(batch["text"]))
            flags = {
                name: np.repeat(batch[name].fill_null(0).to_numpy(), np.diff(offsets))
                for name in count_columns
            }
            buffer.append(sum_by_unit(pa.table({"unit": units, **flags})))
            if sum(map(len, buffer)) > _MAX_BUFFERED_UNITS:
                buffer = [sum_by_unit(pa.concat_tables(buffer))]
                if 2 * len(buffer[0]) > _MAX_BUFFERED_UNITS:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from sum_by_unit(pa.concat_tables(buffer)).to_batches()

    flagged = docs.select(
        text(),
        *(condition.cast("byte").alias(name) for name, condition in conditions.items()),
    )
    schema = ", ".join(
        [f"unit {splitter.kind}", *(f"{name} long" for name in count_columns)]
    )
    return (
        flagged.mapInArrow(count_partition, schema)
        .groupBy("unit")
        .agg(*sum_columns(*count_columns))
    )


def collect_most_frequent(unit_counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short units with the highest ``count`` from a materialized table.

    The cutoff comes from a histogram of the counts with a few hundred bins, which avoids sorting the table.
    """
    short_units = unit_counts.where(
        (col("count") > 0) & (octet_length("unit") <= SHORT_UNIT_BYTES)
    )
    count_bin = floor(4 * log2("count"))
    selected_bins, remaining = [], limit
    for bin_id, size in sorted(
        short_units.groupBy(count_bin).count().collect(), reverse=True
    ):
        remaining -= size
        if remaining >= 0:
            selected_bins.append(bin_id)
    return short_units.where(count_bin.isin(selected_bins)).toArrow().combine_chunks()


@dataclass(frozen=True)
class UnitValues:
    """A ``table`` of ``unit``, ``count`` and ``value``, with a row for every unit of the texts to be scored."""

    units: UnitSplitter
    table: DataFrame


def sum_unit_values(
    docs: DataFrame,
    passthrough: Column,
    models: Mapping[str, UnitValues],
    broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """For each row, return ``passthrough`` as the column ``carried`` and one struct per model, named after it.

    The struct holds the text's number of ``units``, how many of them are ``known`` (have a positive count),
    and the ``total`` of their values.

    Models can be any size. Up to ``broadcast_units`` of a model's most frequent units, which would be hot join
    keys, are broadcast and summed map-side. The rest are joined. Text is never shuffled.
    """
    sc = docs.sparkSession.sparkContext
    splitters = {name: model.units.split for name, model in models.items()}
    tables = {
        name: collect_most_frequent(model.table, broadcast_units).to_pandas()
        for name, model in models.items()
    }
    common_values = sc.broadcast(
        {name: table.set_index("unit")["value"] for name, table in tables.items()}
    )

    def compute_partial_sums(batch: pa.RecordBatch) -> dict:
        sums = {
            name: _sum_common_units(split(batch["text"]), common_values.value[name])
            for name, split in splitters.items()
        }
        return {"carried": batch["carried"], **sums}

    input_df = docs.select(passthrough.alias("carried"), text())
    fields = [f"carried {input_df.schema['carried'].dataType.simpleString()}"] + [
        f"{name} struct<units: long, known: long, total: double, rare: array<{model.units.kind}>>"
        for name, model in models.items()
    ]
    partial_sums = map_texts(input_df, compute_partial_sums, ", ".join(fields))
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )

    result = partial_sums.withColumns(
        {name: col(name).dropFields("rare") for name in models}
    )
    for name, model in models.items():
        rare_units = lookup_join(
            partial_sums.select("row", explode(f"{name}.rare").alias("unit")),
            model.table,
            ["unit"],
            "inner",
        )
        rare_sums = rare_units.groupBy("row").agg(
            count_if(col("count") > 0).alias("known"), F.sum("value").alias("total")
        )
        totals = [
            (col(name)[field] + zeroifnull(field)).alias(field)
            for field in ("known", "total")
        ]
        result = result.join(rare_sums, "row", "left").withColumn(
            name, struct(f"{name}.units", *totals)
        )
        result = result.drop("known", "total")
    return result.drop("row")


def _lookup_indices(units: pa.Array, index: pd.Index) -> np.ndarray:
    """Return each unit's position in ``index``, or -1. Only distinct words are converted to Python objects."""
    if pa.types.is_integer(units.type):
        return index.get_indexer(units.to_numpy())
    encoded = units.dictionary_encode()
    return index.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))[
        encoded.indices.to_numpy()
    ]


def _sum_common_units(
    unit_lists: pa.ListArray, common_values: pd.Series
) -> pa.StructArray:
    units, offsets = ragged.from_list_array(unit_lists)
    indices = _lookup_indices(units, common_values.index)
    rare_positions = np.flatnonzero(indices < 0)
    rare_offsets = np.searchsorted(rare_positions, offsets)
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            np.diff(offsets - rare_offsets),
            ragged.sum_lists(
                np.append(common_values.to_numpy(), 0.0)[indices], offsets
            ),
            ragged.to_list_array(units.take(rare_positions), rare_offsets),
        ],
        ["units", "known", "total", "rare"],
    )
