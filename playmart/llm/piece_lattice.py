"""SentencePiece vocabulary lookup tables and the segmentation lattice for a batch of texts."""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from playmart.llm import ragged
from playmart.llm.texts import to_binary_array, to_bytes

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"

# Knuth's 64-bit linear congruential generator.
_MULTIPLIER = 6364136223846793005
_INCREMENT = 1442695040888963407


class PieceVocabulary:
    """The vocabulary of a SentencePiece model with byte fallback. Lookup tables are built lazily."""

    def __init__(self, model: bytes):
        self._model = model
        processor = SentencePieceProcessor(model_proto=model)
        self.size = len(processor)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._opening = b" " if processor.normalize("a") != "a" else b""
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError("the SentencePiece model must have byte fallback")

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization to ``texts``, which must not contain nulls."""
        normalized = map(self._processor.normalize, texts.to_pylist())
        return pa.array(
            [text.replace(_SPACE_MARK, " ") for text in normalized], pa.string()
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each list of ids to text. Control ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, byte_offsets = to_bytes(self._spellings.take(ids))
        byte_strings = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return [
            text.removeprefix(self._opening).decode(errors="replace")
            for text in byte_strings
        ]

    @cached_property
    def log_probabilities(self) -> np.ndarray:
        """Log probability per piece: a unigram model's scores, or a BPE model's ranks converted using Zipf's law."""
        ids = np.array(list(self._pieces))
        scores = np.array(self._processor.get_score(ids.tolist()))
        if np.array_equal(scores, np.rint(scores)):
            weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 10)
            scores = np.log(weights / weights.sum())
        log_probs = np.full(self.size, scores.min())
        log_probs[ids] = scores
        return log_probs

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The trie's transition table and the id of the piece that ends at each state, or -1 if there is none.

        Transitions are indexed by ``256 * state + byte``. Zero means there is no transition.
        """
        edges, terminals = {}, {}
        for piece_id, piece_bytes in self._pieces.items():
            state = 0
            for byte in piece_bytes:
                state = edges.setdefault(256 * state + byte, len(edges) + 1)
            terminals[state] = piece_id
        transitions = np.zeros(256 * (len(edges) + 1), np.min_scalar_type(len(edges)))
        transitions[list(edges)] = list(edges.values())
        piece_by_state = np.full(len(edges) + 1, -1, np.int32)
        piece_by_state[list(terminals)] = list(terminals.values())
        return transitions, piece_by_state

    @cached_property
    def always_parts(self) -> np.ndarray:
        """Boundary mask, indexed by ``256 * byte + next_byte``, that is true if no piece contains the byte pair."""
        is_boundary = np.ones(1 << 16, bool)
        is_boundary[
            [
                256 * left + right
                for piece in self._pieces.values()
                for left, right in pairwise(piece)
            ]
        ] = False
        return is_boundary

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _pieces(self) -> dict[int, bytes]:
        model = self._processor
        ids = list(range(self.size))
        special_flags = zip(
            model.is_byte(ids),
            model.is_control(ids),
            model.is_unknown(ids),
            model.is_unused(ids),
        )
        normal_ids = [
            piece_id for piece_id, flags in enumerate(special_flags) if not any(flags)
        ]
        return {
            i: piece.replace(_SPACE_MARK, " ").encode()
            for i, piece in zip(normal_ids, model.id_to_piece(normal_ids))
        }

    @cached_property
    def _spellings(self) -> pa.Array:
        bytes_by_id = self._pieces | {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        return pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(self.size)],
            pa.large_binary(),
        )


class Lattice:
    """All segmentations of a batch of normalized texts, each weighted by its probability ** ``alpha``.

    Texts are split into chunks, usually words, at boundaries that no piece can cross. Identical chunks share nodes.
    The start nodes of text ``t`` are ``stretches[offsets[t]:offsets[t + 1]]``, and node 0 terminates every chunk.
    The outgoing edges of node ``n`` range from ``first_edge[n]`` to ``first_edge[n + 1]``. Each edge has a
    ``piece``, a ``target`` node and ``log_chance``, its exact log transition probability.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array, alpha: float):
        data, text_offsets = to_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = vocabulary.always_parts.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        self.offsets = np.searchsorted(chunk_offsets, text_offsets)
        encoded_chunks = to_binary_array(data, chunk_offsets).dictionary_encode()

        # One node per byte of each distinct chunk, numbered by remaining bytes so that edges point to lower ids.
        data, chunk_offsets = to_bytes(encoded_chunks.dictionary)
        remaining = np.repeat(chunk_offsets[1:], np.diff(chunk_offsets)) - np.arange(
            len(data)
        )
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        node_ids = np.zeros(len(data) + 1, np.int32)
        node_ids[positions] = np.arange(1, len(data) + 1)
        self.stretches = node_ids[chunk_offsets[:-1]][encoded_chunks.indices.to_numpy()]
        node_ids[chunk_offsets] = 0
        layers = 1 + np.cumsum(np.bincount(remaining, minlength=1))
        self._connect(
            vocabulary, data, np.concatenate([[0], positions]), node_ids, layers
        )
        self._weigh(alpha * vocabulary.log_probabilities, layers)

    def _connect(
        self,
        vocabulary: PieceVocabulary,
        data: np.ndarray,
        positions: np.ndarray,
        node_ids: np.ndarray,
        layers: np.ndarray,
    ) -> None:
        """Build edges by traversing the trie from all nodes at once. Each node lists its longest piece first."""
        transitions, piece_by_state = vocabulary.trie
        degrees = np.zeros(len(positions), np.int64)
        matches = []
        nodes = np.arange(1, len(positions))
        ends = positions[1:]
        states = np.zeros(len(data), np.int64)
        for layer_start in layers[1:]:
            states = transitions[256 * states + data[ends]].astype(np.int64)
            ends = ends + 1
            piece_ids = piece_by_state[states]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (nodes[matched], piece_ids[matched], node_ids[ends[matched]])
            )
            degrees[nodes[matched]] += 1
            active = np.flatnonzero((states > 0) & (nodes >= layer_start))
            nodes = nodes[active]
            ends = ends[active]
            states = states[active]
            if not len(nodes):
                break
        unmatched = 1 + np.flatnonzero(degrees[1:] == 0)
        matches.append(
            (
                unmatched,
                vocabulary.byte_ids[data[positions[unmatched]]],
                node_ids[positions[unmatched] + 1],
            )
        )
        degrees[unmatched] = 1

        self.first_edge = ragged.lengths_to_offsets(degrees)
        self.piece, self.target = np.zeros((2, self.first_edge[-1]), np.int32)
        write_offsets = self.first_edge.copy()
        for nodes, piece_ids, targets in reversed(matches):
            edges = write_offsets[nodes]
            self.piece[edges], self.target[edges], write_offsets[nodes] = (
                piece_ids,
                targets,
                edges + 1,
            )

    def _weigh(self, scores: np.ndarray, layers: np.ndarray) -> None:
        """Compute transition probabilities with a backward pass that sums path weights from each node to the end."""
        backward_scores = np.zeros(len(self.first_edge) - 1)
        degrees = np.diff(self.first_edge)
        self.log_chance = scores[self.piece]
        for start, end in pairwise(layers.tolist()):
            edges = slice(self.first_edge[start], self.first_edge[end])
            log_weights = self.log_chance[edges] + backward_scores[self.target[edges]]
            backward_scores[start:end] = np.logaddexp.reduceat(
                log_weights, self.first_edge[start:end] - edges.start
            )
            self.log_chance[edges] = log_weights - np.repeat(
                backward_scores[start:end], degrees[start:end]
            )

        self._chance_so_far = np.exp(self.log_chance)
        for edge_offset in range(1, degrees.max() - 1):
            edges = self.first_edge[:-1][degrees > edge_offset + 1] + edge_offset
            self._chance_so_far[edges] += self._chance_so_far[edges - 1]
        self._chance_so_far[self.first_edge[2:] - 1] = np.inf

    def siblings(self, edge: int) -> range:
        """Return all edges with the same source node as ``edge``."""
        next_node = np.searchsorted(self.first_edge, edge, side="right")
        return range(self.first_edge[next_node - 1], self.first_edge[next_node])

    def walk(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the end, using only its own seed. Return the edges and path offsets."""
        lengths = np.zeros(len(nodes), np.int64)
        path_ids, steps = np.arange(len(nodes)), []
        while len(active := np.flatnonzero(nodes > 0)):
            path_ids = path_ids[active]
            seeds = seeds[active] * _MULTIPLIER + _INCREMENT
            draws = (seeds >> 11) * 2.0**-53
            edges = self.first_edge[nodes[active]]
            pending = np.flatnonzero(draws >= self._chance_so_far[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self._chance_so_far[edges[pending]]]
            steps.append((path_ids, edges))
            lengths[path_ids] = len(steps)
            nodes = self.target[edges]

        offsets = ragged.lengths_to_offsets(lengths)
        paths = np.zeros(offsets[-1], np.int64)
        for step, (path_ids, edges) in enumerate(steps):
            paths[offsets[path_ids] + step] = edges
        return paths, offsets
