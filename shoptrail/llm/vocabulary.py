"""Build a frequency-ranked vocabulary of a whole corpus and encode texts as token ids.

Texts are ASCII-lowercased, split on whitespace and terminated with an end token. Words are
identified by 64-bit hashes. Because ids are ordered by frequency, a token's count can be looked up
by id in a table with one row per distinct count, which has at most sqrt(2n) rows for n tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, desc, explode, when

from shoptrail.llm import arrays
from shoptrail.llm.batches import (
    Columns,
    map_partitions,
    iter_text_chunks,
    sanitized_text,
)
from shoptrail.llm.counting import count_keys
from shoptrail.llm.tables import eager_shuffle_cleanup, store
from shoptrail.llm.words import Words
from shoptrail.operators.sheets import with_row_numbers
from shoptrail.sources.workspace import temporary_tables

# Only the most frequent words are broadcast, skipping any that are too rare to be worth it.
# The rest are resolved with a join. Neither limit affects the results.
MAX_BROADCAST_WORDS = 2**20
_MIN_BROADCAST_COUNT = 3

# Additive smoothing constant, applied to every token including the unknown token.
PSEUDO_COUNT = 0.1

_END_HASH = 0
_BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded unigram counts: each distinct count, descending, with its first id.

    The last entry is the unknown token, whose count is 0.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    end_id: int

    @property
    def unknown_id(self) -> int:
        """The id for out-of-vocabulary words, which equals the vocabulary size."""
        return int(self.first_ids[-1])

    @property
    def id_bytes(self) -> int:
        """The width of a packed token id in bytes."""
        return arrays.min_byte_width(self.unknown_id)

    @property
    def total(self) -> int:
        """The total number of tokens in the corpus."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def probability(self, counts: np.ndarray | int) -> np.ndarray:
        """Return the smoothed probability of tokens with the given counts."""
        return (counts + PSEUDO_COUNT) / (
            self.total + PSEUDO_COUNT * (self.unknown_id + 1)
        )

    def log_probability(self, ids: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token id."""
        run_indices = np.searchsorted(self.first_ids, ids, side="right") - 1
        return np.log10(self.probability(self.counts))[run_indices]


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    hashes = np.insert(words.hashes(), np.cumsum(words.counts), _END_HASH)
    return hashes.view(np.int64), words.counts + 1


def _encode_common(
    common: Broadcast, unigrams: Unigrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Encode documents in blocks, giving rare words the unknown id and listing their hashes."""
    for chunk_index, chunk in enumerate(iter_text_chunks(batches, _BLOCK_BYTES)):
        hashes, lengths = _hash_tokens(chunk["text"])
        ids = common.value.get_indexer(hashes)
        rare_indices = np.flatnonzero(ids < 0)
        ids[rare_indices] = unigrams.unknown_id
        offsets = arrays.lengths_to_offsets(lengths)
        yield {
            "doc_id": chunk["doc_id"],
            "block": np.full(
                len(lengths), TaskContext.get().partitionId() << 32 | chunk_index
            ),
            "start": offsets[:-1],
            "n_tokens": lengths,
            "ids": arrays.pack_records([ids], [unigrams.id_bytes], lengths),
            "rare": arrays.to_list_array(
                hashes[rare_indices], np.diff(np.searchsorted(rare_indices, offsets))
            ),
        }


def _encode_rare(unigrams: Unigrams, block: pa.Table, lookup: pa.Table) -> pa.Table:
    """Fill in the ids of a block's rare words from a (word, id) lookup table."""
    lengths = block["n_tokens"].to_numpy()
    (ids,) = arrays.unpack_records(block["ids"].combine_chunks(), [unigrams.id_bytes])
    rare_ids = lookup["id"].take(
        pc.index_in(pc.list_flatten(block["rare"]), lookup["word"])
    )
    ids[ids == unigrams.unknown_id] = rare_ids.fill_null(unigrams.unknown_id).to_numpy()
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            **{name: block[name] for name in ("doc_id", "block", "start", "n_tokens")},
            "ids": arrays.pack_records([ids], [unigrams.id_bytes], lengths),
            "n_known": np.add.reduceat(ids != unigrams.unknown_id, starts),
            "unigram_score": np.add.reduceat(unigrams.log_probability(ids), starts),
        }
    )


@dataclass(frozen=True)
class Vocabulary:
    """A materialized (word, count, id) table of every distinct token in a corpus."""

    table: DataFrame
    unigrams: Unigrams

    @classmethod
    def of(cls, docs: DataFrame) -> "Vocabulary":
        """Build the vocabulary from all documents. Duplicate rows are counted each time."""
        token_counts = count_keys(
            docs.select(sanitized_text()),
            lambda batches: (
                _hash_tokens(chunk["text"])[0] for chunk in iter_text_chunks(batches)
            ),
            lambda words, counts: {"word": words, "count": counts},
            "word bigint, count bigint",
        )
        with temporary_tables(docs.sparkSession) as keep, eager_shuffle_cleanup(
            docs.sparkSession
        ):
            counts = store(token_counts)
            table = keep(with_row_numbers(counts.orderBy(desc("count"), "word"), "id"))
        end_id = F.max(when(col("word") == _END_HASH, col("id"))).alias("end_id")
        histogram = (
            table.groupBy("count").agg(count("*").alias("words"), end_id).toArrow()
        )
        histogram = histogram.sort_by([("count", "descending")])
        unigrams = Unigrams(
            arrays.lengths_to_offsets(histogram["words"].to_numpy()),
            np.append(histogram["count"].to_numpy(), 0),
            pc.max(histogram["end_id"]).as_py() or 0,
        )
        return cls(table, unigrams)

    def encode(
        self, docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Materialize each document's packed ``ids`` with n_tokens, n_known and unigram_score.

        Documents are grouped into blocks of bounded size; ``start`` is a document's token offset
        within its ``block``.
        """
        spark, unigrams = docs.sparkSession, self.unigrams
        is_common = (col("id") < max_broadcast_words) & (
            col("count") >= _MIN_BROADCAST_COUNT
        )
        common_words = (
            self.table.where(is_common).select("id", "word").toArrow().sort_by("id")
        )
        common_bc = spark.sparkContext.broadcast(
            pd.Index(common_words["word"].to_numpy())
        )
        base_schema = (
            "doc_id bigint, block bigint, start bigint, n_tokens bigint, ids binary"
        )
        with temporary_tables(spark) as keep, eager_shuffle_cleanup(spark):
            blocks = store(
                map_partitions(
                    docs.select("doc_id", sanitized_text()),
                    partial(_encode_common, common_bc, unigrams),
                    f"{base_schema}, rare array<bigint>",
                )
            )
            rare_words = blocks.select(
                "block", explode(array_distinct("rare")).alias("word")
            )
            rare_lookup = rare_words.join(self.table.where(~is_common), "word").select(
                "block", "word", "id"
            )
            return keep(
                blocks.groupBy("block")
                .cogroup(rare_lookup.toDF("of_block", "word", "id").groupBy("of_block"))
                .applyInArrow(
                    lambda block, lookup: _encode_rare(unigrams, block, lookup),
                    f"{base_schema}, n_known bigint, unigram_score double",
                )
            )
