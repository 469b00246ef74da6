"""Sample distinct SentencePiece segmentations and decode them back to text.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples k of them without
replacement (Kool, van Hoof and Welling, 2019). An A* search finds the top k without enumerating the rest. Its
priority queue holds sets of lattice paths, each keyed by its maximum perturbed score, which is sampled top-down
(Maddison, Tarlow and Minka, 2014). The lattice gives the exact weight of every set, so the search expands the best
set directly into a complete path and queues the alternative branches along that path.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from playmart.llm import ragged
from playmart.llm.frames import doc_id, row_key, text
from playmart.llm.piece_lattice import Lattice, PieceVocabulary
from playmart.llm.tasks import broadcast_with_code, map_texts
from playmart.llm.vocabularies import SENTENCE_PIECE_FILE, read_vocabulary


def sample_segmentations(
    docs: DataFrame,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
    model_file: str = SENTENCE_PIECE_FILE,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, or all of them if there are fewer.

    Returns one row per segmentation with the ``doc_id``, the ``sample`` index in sampling order, the ``ids`` and:

    - ``log_probability``: the log probability in a single draw. A smaller ``alpha`` flattens the distribution.
    - ``log_inclusion``: the log inclusion probability, given the highest perturbed score that was not sampled.
      Weighting samples by probability divided by inclusion probability gives unbiased estimates.
    - ``round_trip``: whether the ids decode to the original text. Only the model's normalization can prevent that.

    Sampling depends only on ``seed`` and the row's id and text, so it is deterministic across retries and
    repartitioning, and duplicate rows get identical samples even with null ids. A null or empty text has one
    sample with empty ``ids``. Other columns are ignored, and empty input gives empty output.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be at least 1, and alpha at least 0")
    return map_texts(
        docs.select(
            doc_id(), text(), xxhash64(row_key(), lit(seed).cast("long")).alias("seed")
        ),
        partial(
            _sample_batch,
            vocabulary=_broadcast_vocabulary(docs.sparkSession, model_file),
            samples=samples,
            alpha=alpha,
        ),
        "doc_id long, sample long, ids array<int>, log_probability double, log_inclusion double, round_trip boolean",
    )


def decode_pieces(
    spark: SparkSession, ids: Column, model_file: str = SENTENCE_PIECE_FILE
) -> Column:
    """Decode each array of ids to text. Return null if the array is null or has a null or out-of-vocabulary id."""
    vocabulary = _broadcast_vocabulary(spark, model_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        values, offsets = ragged.from_list_array(id_lists)
        values = values.fill_null(-1).to_numpy()
        is_unknown = (values < 0) | (values >= vocabulary.value.size)
        is_invalid = (
            ragged.sum_lists(is_unknown, offsets) > 0
        ) | id_lists.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            vocabulary.value.decode(np.where(is_unknown, 0, values), offsets),
            pa.string(),
            mask=is_invalid,
        )

    return arrow_udf(decode, "string")(ids)


def _broadcast_vocabulary(spark: SparkSession, model_file: str) -> Broadcast:
    return broadcast_with_code(spark, PieceVocabulary(read_vocabulary(model_file)))


@dataclass(order=True)
class _SearchBranch:
    """The set of paths that start with ``prefix`` and continue with any edge not in ``barred``."""

    negated_score: float
    prefix: np.ndarray = field(compare=False)
    barred: list[int] = field(compare=False)


class _SegmentationSearch:
    """A* search state for one text. Lattice walks are batched across texts between ``begin`` and ``finish``."""

    def __init__(self, lattice: Lattice, row: int, seed: int):
        self._lattice = lattice
        self._stretches = lattice.stretches[
            lattice.offsets[row] : lattice.offsets[row + 1]
        ]
        self._random = np.random.default_rng(seed)
        self.agenda = [_SearchBranch(-self._random.gumbel(), np.zeros(0, np.int64), [])]
        self.found: list[tuple[np.ndarray, float]] = []

    def begin(self) -> tuple[np.ndarray, np.ndarray]:
        """Pop the best branch from the queue. Return the start nodes and seeds for the rest of its best path."""
        self._best = heapq.heappop(self.agenda)
        self._prefix, nodes = self._best.prefix, self._stretches
        if self._best.barred:
            edges = self._open_edges(self._best.barred)
            edge = edges[
                np.argmax(self._random.gumbel(self._lattice.log_chance[edges]))
            ]
            completed_chunks = np.count_nonzero(self._lattice.target[self._prefix] == 0)
            nodes = np.append(self._lattice.target[edge], nodes[completed_chunks + 1 :])
            self._prefix = np.append(self._prefix, edge)
        return nodes, self._random.bit_generator.random_raw(len(nodes))

    def finish(self, suffix: np.ndarray, max_branches: int) -> None:
        """Record the full path, split the rest of its branch by divergence point and queue the top ``max_branches``."""
        path = np.concatenate([self._prefix, suffix])
        log_probs = self._lattice.log_chance[path]
        self.found.append((self._lattice.piece[path], log_probs.sum()))

        prefix_len = len(self._best.prefix)
        with np.errstate(divide="ignore"):
            branch_log_probs = np.log(-np.expm1(log_probs[prefix_len:]))
        if self._best.barred:
            remaining_edges = self._open_edges([*self._best.barred, path[prefix_len]])
            branch_log_probs[0] = np.logaddexp.reduce(
                self._lattice.log_chance[remaining_edges]
            )
        scores = (np.cumsum(log_probs) - log_probs)[prefix_len:] + branch_log_probs
        scores -= np.log(self._random.standard_exponential(len(scores)))
        for step in np.argpartition(-scores, min(max_branches, len(scores)) - 1)[
            :max_branches
        ].tolist():
            if scores[step] > -np.inf:
                negated_score = np.logaddexp(self._best.negated_score, -scores[step])
                excluded = [
                    *([] if step else self._best.barred),
                    path[prefix_len + step],
                ]
                heapq.heappush(
                    self.agenda,
                    _SearchBranch(
                        negated_score, path[: prefix_len + step].copy(), excluded
                    ),
                )

    def threshold(self) -> float:
        """Return the highest perturbed score among the paths that were not sampled."""
        return -self.agenda[0].negated_score if self.agenda else -np.inf

    def _open_edges(self, excluded: list[int]) -> list[int]:
        return [
            edge for edge in self._lattice.siblings(excluded[0]) if edge not in excluded
        ]


def _sample_batch(
    batch: pa.RecordBatch, vocabulary: Broadcast, samples: int, alpha: float
) -> dict:
    lattice = Lattice(
        vocabulary.value, vocabulary.value.normalize(batch["text"]), alpha
    )
    searches = [
        _SegmentationSearch(lattice, row, seed)
        for row, seed in enumerate(batch["seed"].view(pa.uint64()).to_pylist())
    ]
    for remaining_samples in range(samples, 0, -1):
        if active := [search for search in searches if search.agenda]:
            nodes, seeds = zip(*(search.begin() for search in active))
            edges, offsets = lattice.walk(np.concatenate(nodes), np.concatenate(seeds))
            for search, suffix in zip(
                active, np.split(edges, offsets[np.cumsum(list(map(len, nodes)))])
            ):
                search.finish(suffix, remaining_samples)

    counts = np.array([len(search.found) for search in searches])
    rows = np.repeat(np.arange(len(batch)), counts)
    paths, log_probabilities = zip(
        *(sample for search in searches for sample in search.found)
    )
    ids, offsets = np.concatenate(paths), ragged.lengths_to_offsets(
        list(map(len, paths))
    )
    margins = (
        log_probabilities - np.array([search.threshold() for search in searches])[rows]
    )
    texts = batch["text"].to_pylist()
    return {
        "doc_id": batch["doc_id"].take(rows),
        "sample": ragged.concat_ranges(0, counts),
        "ids": ragged.to_list_array(ids, offsets),
        "log_probability": np.array(log_probabilities),
        "log_inclusion": np.where(
            margins < -30, margins, np.log(-np.expm1(-np.exp(margins.clip(-30, 30))))
        ),
        "round_trip": [
            decoded == texts[row]
            for decoded, row in zip(vocabulary.value.decode(ids, offsets), rows)
        ],
    }
