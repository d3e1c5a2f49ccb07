"""SentencePiece n-best encoding and decoding.

A word is a run of spaces plus everything up to the next space, and no piece crosses a word
boundary. A text's lattice is therefore a chain of word lattices, each built once per chunk.
Its n best paths can differ from the best only in the n - 1 words that are cheapest to change.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    col,
    concat,
    reverse,
    size,
    struct,
    transform,
)

from shoptrail.llm import arrays
from shoptrail.llm.batches import Columns, with_batch_columns, with_text_batch_columns
from shoptrail.llm.piece_lattice import COST_PER_NAT, Lattice, Pieces
from shoptrail.llm.vocabulary_files import SENTENCEPIECE_FILE, read_vocabulary

N_BEST = 4

# Larger chunks let more repeated words reuse the same lattice.
_CHUNK_BYTES = 2 * 2**20

_DECODE_BATCH_IDS = 2**20


def _broadcast_pieces(df: DataFrame, model_path: str | None) -> Broadcast:
    pieces = Pieces.of(read_vocabulary(model_path, SENTENCEPIECE_FILE))
    return df.sparkSession.sparkContext.broadcast(pieces)


def _prepend_space(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.binary())
    return pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_join_element_wise(b"", texts, b" ")
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = arrays.get_binary_buffers(texts)
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & arrays.run_start_mask(is_space), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _next_best_segmentations(
    get_paths: Callable[[int], list],
    n: int,
    words: np.ndarray,
    cost_gaps: np.ndarray,
    starts: np.ndarray,
) -> list[tuple[int, tuple]]:
    """Return a text's next n - 1 segmentations as (extra cost, edits) relative to the best.

    For each of the text's ``words``, ``cost_gaps`` is the extra cost of its second-best path and
    ``starts`` is the position of its first piece.
    """
    if n == 1 or not len(words):
        return []
    kth = min(n - 1, len(words)) - 1
    candidates = np.flatnonzero(cost_gaps <= np.partition(cost_gaps, kth)[kth])
    beam = [(0, ())]
    for pos in sorted(
        candidates[np.argsort(cost_gaps[candidates], kind="stable")[: n - 1]].tolist()
    ):
        (_, best_ids), *alternatives = get_paths(words.item(pos))
        beam += [
            (cost + extra_cost, (*edits, (starts.item(pos), len(best_ids), ids)))
            for cost, edits in beam
            for extra_cost, ids in alternatives
        ]
        beam = sorted(beam)[:n]
    return beam[1:]


def _encode(pieces: Broadcast, n: int, texts: pa.Array) -> Columns:
    texts = _prepend_space(texts)
    words, word_counts = _split_words(texts)
    encoded_words = words.dictionary_encode()
    codes = encoded_words.indices.to_numpy()
    lattice = Lattice(pieces.value, encoded_words.dictionary)
    word_piece_ids, word_costs, word_cost_gaps = lattice.best()

    best_paths = word_piece_ids.take(codes)
    piece_offsets = best_paths.offsets.to_numpy()
    word_offsets = arrays.lengths_to_offsets(word_counts)
    n_pieces = np.diff(piece_offsets[word_offsets])
    ids = arrays.to_list_array(best_paths.flatten(), n_pieces)
    costs = arrays.list_sums(word_costs[codes], word_counts)
    cost_gaps = word_cost_gaps[codes]

    get_paths = cache(partial(lattice.n_best, n=n))
    alternatives = []
    for cost, start, end in zip(
        costs.tolist(), word_offsets, word_offsets[1:], strict=False
    ):
        starts = piece_offsets[start:end] - piece_offsets[start]
        next_best = _next_best_segmentations(
            get_paths, n, codes[start:end], cost_gaps[start:end], starts
        )
        alternatives.append(
            [(-(cost + extra) / COST_PER_NAT, edits) for extra, edits in next_best]
        )
    return {
        "piece_ids": ids,
        "n_pieces": n_pieces,
        "score": -costs / COST_PER_NAT,
        "alternatives": alternatives,
        "round_trip": pc.equal(pieces.value.spell(ids), texts),
    }


def encode(
    docs: DataFrame, n_best: int = N_BEST, model_path: str | None = None
) -> DataFrame:
    """Add each text's most likely segmentation and up to ``n_best`` - 1 alternatives.

    ``piece_ids``, ``n_pieces`` and ``score`` (natural log probability) describe the best one.
    ``alternatives`` ranks the rest, each as a score and a list of edits. An edit replaces
    ``length`` ids at ``start`` in the best segmentation with ``ids``. ``round_trip`` is true if
    decoding the ids reproduces the text. Ties are broken in favour of the longer last piece.

    Texts are not normalised. Out-of-vocabulary characters and a literal U+2581 use byte
    fallback. Null or empty text has no pieces, a score of 0 and no alternatives.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    return with_text_batch_columns(
        docs,
        partial(_encode, _broadcast_pieces(docs, model_path), n_best),
        "piece_ids array<int>, n_pieces bigint, score double, alternatives array<struct<"
        "score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>, "
        "round_trip boolean",
        chunk_bytes=_CHUNK_BYTES,
    )


def expand_segmentations() -> Column:
    """Expand the output of ``encode`` into the (score, piece_ids) of all n segmentations."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        end = edit["start"] + edit["length"]
        tail = F.slice(ids, end + 1, size(ids) - end)
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], tail)

    def expand(alternative: Column) -> Column:
        ids = aggregate(reverse(alternative["edits"]), col("piece_ids"), apply_edit)
        return struct(alternative["score"].alias("score"), ids.alias("piece_ids"))

    return array_prepend(
        transform("alternatives", expand), struct("score", "piece_ids")
    )


def _decode(pieces: Broadcast, ids: pa.Array) -> Iterator[Columns]:
    for rows in arrays.slice_by_weight(
        ids.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_IDS
    ):
        raw_texts = pieces.value.spell(ids[rows]).to_pylist()
        texts = [raw.removeprefix(b" ").decode(errors="replace") for raw in raw_texts]
        yield {
            "text": pc.if_else(ids[rows].is_valid(), pa.array(texts, pa.string()), None)
        }


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``piece_ids`` into a ``text`` column, which is null for a null array.

    Control pieces produce no output, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode_batch = partial(_decode, _broadcast_pieces(df, model_path))
    return with_batch_columns(
        df, decode_batch, [col("piece_ids").cast("array<int>")], "text string"
    )
