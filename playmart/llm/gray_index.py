"""An exact Hamming-distance join of 64-bit fingerprints using a Gray-order hierarchical index.

Neighbours in Gray order share most of their leading bits. The index factors a group's common bits into its
parent node, as a mask and a pattern. A search accumulates the distance as it descends and prunes a subtree as
soon as the distance exceeds the threshold (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", 2015).

Spark sorts the fingerprints and splits them into pages of bounded size. The pages are the top-level nodes and
are pruned in Spark. The levels below a page are searched within a task.

Pruning is ineffective inside a dense cluster of near-duplicates (the ``crowd`` column), but edges between close
neighbours in the sort order connect nearly all of such a cluster. The first pass therefore searches only within
small pages. The second pass finds the remaining edges and never compares members of the same cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, shiftrightunsigned

from playmart.llm import ragged
from playmart.llm.components import find_connected_components
from playmart.llm.frames import materialize
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import release

FANOUT = 4
_SMALL_PAGE_SIZE = 32
_SEARCH_BATCH_SIZE = 1 << 17


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    lead_blocks: int = 2,
    page_size: int = 4096,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct, non-null longs in the ``fingerprint`` column. Each task reduces the pairs
    it finds to one edge per fingerprint, so a dense cluster never produces all of its pairs.

    The bits are split into ``max_distance + lead_blocks`` blocks, so two close fingerprints match in at least
    ``lead_blocks`` of them. One index is built per combination of blocks, and its root buckets the fingerprints
    by those bits, so few pages need to be compared. One block suits up to about a hundred million fingerprints,
    two up to tens of billions. Neither ``lead_blocks`` nor ``page_size`` changes the resulting components.
    """
    if max_distance < 0 or lead_blocks < 1 or max_distance + lead_blocks > 64:
        raise ValueError(
            "max_distance must be at least 0, lead_blocks at least 1, and their sum at most 64"
        )
    entries = fingerprints.select(
        "fingerprint",
        explode(lit(_build_prefix_masks(max_distance, lead_blocks))).alias("lead"),
    )
    pages = _build_pages(
        entries.withColumn("crowd", lit(None).cast("long")),
        min(page_size, _SMALL_PAGE_SIZE),
    )
    components = find_connected_components(
        _links(_build_intra_page_probes(pages), max_distance)
    )

    pending_entries = pages.filter("has_peers").select(
        explode("members").alias("fingerprint"), "lead"
    )
    clustered_pages = _build_pages(
        pending_entries.join(
            _find_large_components(components, page_size), "fingerprint", "left"
        ),
        page_size,
    )
    release(pages)
    return components.toDF("a", "b").union(
        _links(
            _build_intra_page_probes(clustered_pages).union(
                _build_cross_page_probes(clustered_pages, max_distance)
            ),
            max_distance,
        )
    )


def _find_large_components(components: DataFrame, page_size: int) -> DataFrame:
    """Return every ``fingerprint`` in a component larger than a page, with the component's root as ``crowd``."""
    roots = (
        components.groupBy("root")
        .count()
        .filter(col("count") >= page_size)
        .select("root")
    )
    return (
        lookup_join(components, roots, ["root"], "left_semi")
        .union(roots.select("root", "root"))
        .toDF("fingerprint", "crowd")
    )


def _build_pages(entries: DataFrame, page_size: int) -> DataFrame:
    """Sort each index's fingerprints by bucket, ``crowd`` (if known) and Gray rank, and split them into pages."""
    ranked = entries.withColumns(
        {"bucket": expr("fingerprint & lead"), "rank": col("fingerprint")}
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    sort_keys = ["lead", "bucket", "crowd", "rank"]
    return materialize(
        ranked.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_split_into_pages, page_size=page_size),
            "lead long, bucket long, crowd long, first long, mask long, has_peers boolean, members array<long>",
        )
    )


def _build_intra_page_probes(pages: DataFrame) -> DataFrame:
    """Return the pages not yet known to be connected, each with its own members as probes."""
    return pages.filter("crowd IS NULL AND size(members) > 1").selectExpr(
        "members", "members AS probes"
    )


def _build_cross_page_probes(pages: DataFrame, max_distance: int) -> DataFrame:
    """Pair each page with probes from later pages in its bucket, skipping those too distant or in its cluster."""
    peers = pages.filter("has_peers")
    headers = peers.select(
        "lead", "bucket", "first", "mask", coalesce("crowd", "first").alias("party")
    )
    # All pages of a cluster share one group key (``party``), so pairs within a cluster are never generated.
    groups = headers.select(
        "lead", "bucket", col("party").alias("other_party")
    ).distinct()
    other_headers = headers.toDF("lead", "bucket", "other", "other_mask", "other_party")
    candidate_pairs = (
        headers.join(groups, ["lead", "bucket"])
        .filter("party < other_party")
        .join(other_headers, ["lead", "bucket", "other_party"])
        .filter(f"bit_count((first ^ other) & mask & other_mask) <= {max_distance}")
    )
    # Spark sizes partitions by bytes and would put these small rows in one task, though each is a full page search.
    n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        candidate_pairs.repartition(n_partitions, "lead", "first", "other")
        .join(
            peers.selectExpr("lead", "first AS other", "members AS probes"),
            ["lead", "other"],
        )
        .join(peers.select("lead", "first", "members"), ["lead", "first"])
        .select("members", "probes")
    )


def _links(page_probes: DataFrame, max_distance: int) -> DataFrame:
    return page_probes.mapInArrow(
        partial(_find_page_edges, max_distance=max_distance), "a long, b long"
    )


def _build_prefix_masks(max_distance: int, lead_blocks: int) -> np.ndarray:
    n_blocks = max_distance + lead_blocks
    block_masks = [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
    return np.array(
        [sum(masks) for masks in combinations(block_masks, lead_blocks)], np.uint64
    ).view(np.int64)


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted fingerprints into pages. All members of a page match its ``first`` on the bits in its ``mask``.

    ``has_peers`` is true if the page's bucket may continue in another page. Single-fingerprint pages without peers
    cannot produce an edge and are dropped.
    """
    for batch in filter(len, batches):
        lead, bucket, members = (
            batch[name].to_numpy() for name in ("lead", "bucket", "fingerprint")
        )
        cluster = (
            batch["crowd"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        same_bucket = (lead[1:] == lead[:-1]) & (bucket[1:] == bucket[:-1])
        run_starts = np.append(
            0, 1 + np.flatnonzero(~same_bucket | (cluster[1:] != cluster[:-1]))
        )
        starts = np.flatnonzero(
            ragged.concat_ranges(0, np.diff(run_starts, append=len(members)))
            % page_size
            == 0
        )
        offsets = np.append(starts, len(members))
        bucket_may_continue = np.concatenate([[True], same_bucket, [True]])[offsets]
        has_peers = bucket_may_continue[:-1] | bucket_may_continue[1:]
        pages = pa.record_batch(
            {
                "lead": lead[starts],
                "bucket": bucket[starts],
                "crowd": batch["crowd"].take(starts),
                "first": members[starts],
                "mask": np.bitwise_and.reduceat(members, starts)
                | ~np.bitwise_or.reduceat(members, starts),
                "has_peers": has_peers,
                "members": ragged.to_list_array(members, offsets),
            }
        )
        yield pages.filter(has_peers | (np.diff(offsets) > 1))


class _TreeLevel(NamedTuple):
    """The nodes at one tree level. ``mask`` excludes the bits already factored out by an ancestor."""

    mask: np.ndarray
    pattern: np.ndarray
    child_offsets: np.ndarray | None


def _build_trees(members: np.ndarray, offsets: np.ndarray) -> list[_TreeLevel]:
    """Build one tree per page, returned as levels from the leaf fingerprints up to the page roots."""
    levels = []
    position = ragged.concat_ranges(0, np.diff(offsets))
    ones = members
    zeros = ~members
    child_offsets = None
    while position.any():
        starts = np.flatnonzero(position % FANOUT == 0)
        parent_ones = np.bitwise_and.reduceat(ones, starts)
        parent_zeros = np.bitwise_and.reduceat(zeros, starts)
        parent_offsets = np.append(starts, len(position))
        parent_mask = np.repeat(parent_ones | parent_zeros, np.diff(parent_offsets))
        levels.append(_TreeLevel((ones | zeros) & ~parent_mask, ones, child_offsets))
        ones = parent_ones
        zeros = parent_zeros
        child_offsets = parent_offsets
        position = position[starts] // FANOUT
    return [*levels, _TreeLevel(ones | zeros, ones, child_offsets)]


def _search_trees(
    levels: list[_TreeLevel],
    probes: np.ndarray,
    nodes: np.ndarray,
    distance_budget: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each probe paired with the fingerprints under its node that are within its ``distance_budget``."""
    *lower_levels, level = levels
    distance_budget = distance_budget - np.bitwise_count(
        (probes ^ level.pattern[nodes]) & level.mask[nodes]
    ).view(np.int8)
    candidates = np.flatnonzero(distance_budget >= 0)
    if not lower_levels:
        yield probes[candidates], level.pattern[nodes[candidates]]
        return
    for start in range(0, len(candidates), _SEARCH_BATCH_SIZE):
        batch = candidates[start : start + _SEARCH_BATCH_SIZE]
        first_child = level.child_offsets[nodes[batch]]
        n_children = level.child_offsets[nodes[batch] + 1] - first_child
        yield from _search_trees(
            lower_levels,
            np.repeat(probes[batch], n_children),
            ragged.concat_ranges(first_child, n_children),
            np.repeat(distance_budget[batch], n_children),
        )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each pair in ``a`` and ``b``. ``roots`` maps each element to its set's smallest member."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_page_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Search each row's page for its probes, and emit an edge from each match to its component's smallest member."""
    for batch in batches:
        sizes = sum(column.value_lengths().to_numpy() for column in batch.columns)
        for row_slice in ragged.slice_by_size(sizes, _SEARCH_BATCH_SIZE):
            members, member_offsets = ragged.from_list_array(
                batch["members"][row_slice]
            )
            probes, probe_offsets = ragged.from_list_array(batch["probes"][row_slice])
            members = members.to_numpy()
            probes = probes.to_numpy()
            pages = np.repeat(np.arange(len(probe_offsets) - 1), np.diff(probe_offsets))
            trees = _build_trees(members.view(np.uint64), member_offsets)

            fingerprints = np.union1d(members, probes)
            roots = np.arange(len(fingerprints))
            for pair in _search_trees(
                trees,
                probes.view(np.uint64),
                pages,
                np.full(len(pages), max_distance, np.int8),
            ):
                roots = _union_sets(
                    roots,
                    *(
                        np.searchsorted(fingerprints, side.view(np.int64))
                        for side in pair
                    ),
                )
            is_non_root = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
            )
