"""SentencePiece segmentation lattice with Viterbi and n-best decoding.

A forward Viterbi pass computes the minimum cost of reaching each position. A backward A* search
uses those costs as an exact heuristic and yields paths in order of cost; see Nagata, "A Stochastic
Japanese Morphological Analyzer Using a Forward-DP Backward-A* N-Best Search Algorithm" (1994).
Costs are integers, so sums and ties do not depend on summation order.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from shoptrail.llm import arrays

# Fixed-point scale for negative log probabilities: the cost of a piece with probability 1 / e.
COST_PER_NAT = 2**16

UNREACHABLE_COST = 2**62


@dataclass(frozen=True)
class Pieces:
    """A SentencePiece vocabulary: the bytes and cost of each piece id, plus a byte-level trie.

    Entry n - 1 of ``steps`` is the transition into trie node n, encoded as 256 * parent + byte.
    ``spelled[n]`` is the id of the piece ending at node n, or -1 if there is none.
    """

    texts: pa.Array
    costs: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    steps: pd.Index
    spelled: np.ndarray

    @classmethod
    def of(cls, model_proto: bytes) -> "Pieces":
        """Load a serialised SentencePiece model, which must have byte fallback enabled.

        Unigram model scores are log probabilities. BPE models only provide merge ranks, which are
        converted to probabilities with Zipf's law: the piece at rank r gets weight 1 / r.
        """
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(len(processor))
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("The SentencePiece model must have byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        is_normal = np.array(
            [not any(check(i) for check in special_checks) for i in ids]
        )
        piece_strings = [
            processor.id_to_piece(i).replace("▁", " ") if is_normal[i] else ""
            for i in ids
        ]

        scores = np.array([processor.get_score(i) for i in ids])
        if np.array_equal(scores, np.rint(scores)):
            weights = 1 / np.arange(1, is_normal.sum() + 1)
            scores[is_normal] = np.log(weights / weights.sum())
        scores[~is_normal] = scores[is_normal].min()

        piece_bytes = [piece.encode() for piece in piece_strings]
        transitions = {}
        node_to_piece = {}
        for piece_id in np.flatnonzero(is_normal):
            node = 0
            for byte in piece_bytes[piece_id]:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            node_to_piece[node] = piece_id
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        return cls(
            pa.array(piece_bytes),
            np.rint(-scores * COST_PER_NAT).astype(np.int64),
            np.array([len(piece) == 1 for piece in piece_strings]),
            np.array(byte_ids, np.int32),
            pd.Index(list(transitions)),
            np.array(
                [node_to_piece.get(node, -1) for node in range(len(transitions) + 1)],
                np.int32,
            ),
        )

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes. Raises on null or unknown ids."""
        flat_ids = ids.flatten()
        if flat_ids.null_count:
            raise ValueError("Piece ids must not be null")
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return pc.binary_join(
            arrays.to_list_array(self.texts.take(flat_ids), lengths), b""
        )

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and id of every piece match within a word.

        Out-of-vocabulary characters fall back to byte pieces.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int64)
        in_vocab, edges = np.zeros(len(data), bool), []
        for length in count(1):
            nodes = (
                self.steps.get_indexer(256 * nodes + data[starts + (length - 1)]) + 1
            )
            piece_ids = self.spelled[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            match_starts = starts[matched]
            piece_ids = piece_ids[matched]
            edges.append((match_starts, match_starts + length, piece_ids))
            in_vocab[
                match_starts[self.is_character[piece_ids], None] + np.arange(length)
            ] = True
            active = np.flatnonzero((nodes > 0) & ~is_boundary[starts + length])
            starts, nodes = starts[active], nodes[active]
            if not starts.size:
                break
        oov_positions = np.flatnonzero(~in_vocab).astype(np.int32)
        edges.append(
            (oov_positions, oov_positions + 1, self.byte_ids[data[oov_positions]])
        )
        return [np.concatenate(column) for column in zip(*edges, strict=True)]


class Lattice:
    """A lattice over concatenated words, with byte positions as nodes and pieces as edges."""

    def __init__(self, pieces: Pieces, words: pa.Array):
        data, self._borders = arrays.get_binary_buffers(words)
        starts, ends, ids = pieces.matches(data, self._borders)
        order = arrays.stable_argsort(ends)
        self._starts = starts[order]
        self._ends = ends[order]
        self._ids = ids[order]
        self._costs = pieces.costs[self._ids]
        self._first_edges = arrays.lengths_to_offsets(
            np.bincount(ends, minlength=len(data) + 1)
        )
        # Positions that no piece spans are cut points: every path passes through them.
        self._is_cut = ~arrays.coverage_mask(starts + 1, ends, len(data) + 1)
        self._forward = self._viterbi()

    def _viterbi(self) -> np.ndarray:
        """Compute the minimum cost to each position, vectorised over segments between cuts."""
        cut_points = np.flatnonzero(self._is_cut)
        segment_ids = np.cumsum(self._is_cut) - 1
        depths = self._starts - cut_points[segment_ids[self._starts]]
        order = arrays.stable_argsort(depths)
        local_costs = np.full(len(segment_ids), UNREACHABLE_COST)
        for edges in np.split(order, arrays.find_runs(depths[order])[0][1:]):
            start_costs = (
                local_costs[self._starts[edges]] if depths[edges[:1]].any() else 0
            )
            np.minimum.at(
                local_costs, self._ends[edges], start_costs + self._costs[edges]
            )
        return (
            np.where(self._is_cut, 0, local_costs)
            + arrays.lengths_to_offsets(local_costs[cut_points[1:]])[segment_ids]
        )

    def best(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each word's best piece ids, their cost, and the margin to the second-best path."""
        slack = self._forward[self._starts] + self._costs - self._forward[self._ends]
        tight_edges = np.flatnonzero(slack == 0)
        backpointers = np.zeros(len(self._forward), np.int64)
        np.maximum.at(backpointers, self._ends[tight_edges], tight_edges)
        on_path = np.zeros(len(self._forward), bool)
        positions = np.flatnonzero(self._is_cut)[1:]
        while positions.size:
            on_path[positions] = True
            positions = self._starts[backpointers[positions]]
            positions = positions[~self._is_cut[positions]]
        path_edges = backpointers[on_path]
        # The second-best path last rejoins the best path via the off-path edge with minimum slack.
        slack[path_edges] = UNREACHABLE_COST
        slack[~on_path[self._ends]] = UNREACHABLE_COST
        margins = np.minimum.reduceat(slack, self._first_edges[self._borders[:-1] + 1])
        lengths = arrays.list_sums(on_path[1:], np.diff(self._borders))
        costs = np.diff(self._forward[self._borders])
        return arrays.to_list_array(self._ids[path_edges], lengths), costs, margins

    def n_best(self, word_index: int, n: int) -> list[tuple[int, list[int]]]:
        """Return a word's n best paths in cost order, as (cost above the best, piece ids).

        Equal estimates are expanded in LIFO order, so ties do not widen the search.
        """
        word_start, word_end = self._borders[word_index : word_index + 2].tolist()
        tiebreaker = count(0, -1)
        heap = [(0, next(tiebreaker), word_end, None)]
        paths = []
        while heap and len(paths) < n:
            extra_cost, _, position, suffix = heapq.heappop(heap)
            if position == word_start:
                paths.append((extra_cost, ids := []))
                while suffix:
                    piece_id, suffix = suffix
                    ids.append(piece_id)
                continue
            base_cost = extra_cost - self._forward.item(position)
            for edge in range(*self._first_edges[position : position + 2].tolist()):
                start = self._starts.item(edge)
                estimate = (
                    base_cost + self._costs.item(edge) + self._forward.item(start)
                )
                heapq.heappush(
                    heap,
                    (estimate, next(tiebreaker), start, (self._ids.item(edge), suffix)),
                )
        return paths
