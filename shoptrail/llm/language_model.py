"""Document scoring with a corpus-wide n-gram language model stored in Elias-Fano tries.

The model is unpruned, so it grows with the corpus and is never broadcast. It is written to shared
storage as shards of bounded size. For scoring, n-grams are shuffled to their shards as packed
records, and the trie lookup results are shuffled back to the originating block of documents.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, shiftright

from shoptrail.llm import arrays
from shoptrail.llm.batches import Columns, iter_key_runs, map_partitions
from shoptrail.llm.counting import pack_by_shard, count_keys
from shoptrail.llm.ngram_shards import HeavyContexts, ShardedModel, Smoothing, extend
from shoptrail.llm.ngram_trie import Trie
from shoptrail.llm.tables import store
from shoptrail.llm.vocabulary import Vocabulary
from shoptrail.settings import SHUFFLE_PARTITIONS
from shoptrail.sources import files
from shoptrail.sources.workspace import get_scratch_dir, temporary_tables

SHARD_TOKENS = 2**19

# Maximum broadcast heavy contexts per context length, enforced by raising the count threshold.
MAX_HEAVY_CONTEXTS = 2**22

_COUNT_BYTES = 4
_LOOKUP_BATCH_SIZE = 2**17


def _iter_ngram_blocks(
    shards: ShardedModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield (block, docs, ngrams) for each run of encoded documents from the same block."""
    for block, docs in iter_key_runs(batches, "block"):
        (ids,) = arrays.unpack_records(docs["ids"], [shards.unigrams.id_bytes])
        yield block, docs, shards.grams(ids, docs["n_tokens"].to_numpy())


def _count_followers(
    encoded_df: DataFrame,
    shards: ShardedModel,
    contexts: Broadcast,
    length: int,
    min_count: int,
) -> DataFrame:
    """Return partial counts of distinct ``followers`` per context, and ``heavy`` word counts."""
    radix = shards.unigrams.unknown_id + 1

    def iter_pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, _, ngrams in _iter_ngram_blocks(shards, batches):
            context_ids = contexts.value.get_indexer(reduce(extend, ngrams[:length], 0))
            yield (context_ids * radix + ngrams[length])[context_ids >= 0]

    def aggregate_by_context(pair_keys: np.ndarray, counts: np.ndarray) -> Columns:
        context_ids, words = np.divmod(pair_keys, radix)
        (starts, followers), is_heavy = (
            arrays.find_runs(context_ids),
            counts >= min_count,
        )
        heavy = pa.StructArray.from_arrays(
            [words[is_heavy], counts[is_heavy]], ["word", "count"]
        )
        return {
            "context": context_ids[starts],
            "followers": followers,
            "heavy": arrays.to_list_array(heavy, arrays.list_sums(is_heavy, followers)),
        }

    schema = "context int, followers bigint, heavy array<struct<word: bigint, count: bigint>>"
    return count_keys(encoded_df, iter_pair_keys, aggregate_by_context, schema)


def _find_heavy_contexts(
    encoded_df: DataFrame, shards: ShardedModel, min_count: int
) -> Iterator[HeavyContexts]:
    """Yield, per length, the contexts seen at least ``min_count`` times, with exact counts."""
    spark = encoded_df.sparkSession
    unigrams = shards.unigrams
    is_heavy = unigrams.counts[:-1] >= min_count
    counts = np.repeat(
        unigrams.counts[:-1][is_heavy], np.diff(unigrams.first_ids)[is_heavy]
    )
    hashes = extend(0, np.arange(len(counts)))
    parent_counts = None
    for length in range(1, shards.smoothing.order):
        if not len(hashes):
            yield HeavyContexts(pd.Index(hashes), counts, counts)
            continue
        contexts = spark.sparkContext.broadcast(pd.Index(hashes))
        with temporary_tables(spark):
            partial_df = store(
                _count_followers(encoded_df, shards, contexts, length, min_count)
            )
            followers = (
                partial_df.groupBy("context")
                .sum("followers")
                .toArrow()
                .sort_by("context")[1]
            )
            children = partial_df.select("context", inline("heavy")).toArrow()
        values = shards.values(counts, parent_counts, followers.to_numpy())
        yield HeavyContexts(pd.Index(hashes), counts, values)
        parents, words, child_counts = (
            column.to_numpy() for column in children.columns
        )
        hashes = extend(hashes[parents], words)
        parent_counts = counts[parents]
        counts = child_counts


def _ngram_field_widths(shards: ShardedModel, payload_bytes: int) -> list[int]:
    return [shards.unigrams.id_bytes] * shards.smoothing.order + [payload_bytes]


def _count_ngrams(
    model: Broadcast, part: int, passes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pre-aggregate n-gram counts within each block, for the shards built in this pass."""
    shards = model.value
    for _, _, ngrams in _iter_ngram_blocks(shards, batches):
        shard_ids = shards.route(ngrams)
        selected = np.flatnonzero(shard_ids % passes == part)
        ngrams = ngrams.take(selected, axis=1)
        # A hash collision can split equal n-grams into several runs; the shard still sums them.
        order = arrays.stable_argsort(reduce(extend, ngrams, 0) & 0x7FFFFFFF)
        run_starts, counts = arrays.find_runs(
            *(sorted_ngrams := ngrams.take(order, axis=1))
        )
        fields = [*sorted_ngrams.take(run_starts, axis=1), counts]
        yield pack_by_shard(
            shard_ids[selected[order[run_starts]]],
            fields,
            _ngram_field_widths(shards, _COUNT_BYTES),
        )


def _build_shards(
    encoded_df: DataFrame, model: Broadcast, part: int, passes: int
) -> DataFrame:
    """Write the tries for one pass, including empty ones, and return their sizes in bytes."""

    def write_shard(rows: pa.Table) -> pa.Table:
        shards = model.value
        records = rows["records"].combine_chunks()
        fields = arrays.unpack_records(
            records, _ngram_field_widths(shards, _COUNT_BYTES)
        )
        trie = shards.build(fields[:-1], fields[-1])
        return pa.table({"bytes": [trie.save(shards.uri(rows["shard"][0].as_py()))]})

    counts_df = map_partitions(
        encoded_df,
        partial(_count_ngrams, model, part, passes),
        "shard bigint, records binary",
    )
    shard_ids_df = encoded_df.sparkSession.range(part, model.value.count, passes)
    records_df = counts_df.union(shard_ids_df.withColumn("records", lit(b"")))
    return store(records_df.groupBy("shard").applyInArrow(write_shard, "bytes bigint"))


@dataclass(frozen=True)
class _ScoringExchange:
    """The three scoring stages: emit lookup requests, run the lookups, aggregate the responses.

    The last field of every record is the token's position within its block.
    """

    model: Broadcast
    position_bytes: int

    def _answer_widths(self) -> list[int]:
        level_bits = self.model.value.smoothing.level_bits()
        return [
            *(arrays.min_byte_width(2**bits - 1) for bits in level_bits),
            self.position_bytes,
        ]

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shards = self.model.value
        widths = _ngram_field_widths(shards, self.position_bytes)
        for block, docs, ngrams in _iter_ngram_blocks(shards, batches):
            positions = arrays.concat_ranges(
                docs["start"].to_numpy(), docs["n_tokens"].to_numpy()
            )
            requests = pack_by_shard(shards.route(ngrams), [*ngrams, positions], widths)
            yield {**requests, "block": np.full(len(requests["shard"]), block)}

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shards = self.model.value
        widths = _ngram_field_widths(shards, self.position_bytes)
        open_trie = lru_cache(maxsize=1)(Trie.open)
        for shard, requests in iter_key_runs(batches, "shard"):
            sizes = pc.binary_length(requests["records"]).to_numpy() // sum(widths)
            for row_slice in arrays.slice_by_weight(sizes, _LOOKUP_BATCH_SIZE):
                fields = arrays.unpack_records(requests["records"][row_slice], widths)
                results = [
                    *shards.look_up(open_trie(shards.uri(shard)), fields[:-1]),
                    fields[-1],
                ]
                records = arrays.pack_records(
                    results, self._answer_widths(), sizes[row_slice]
                )
                yield {"block": requests["block"][row_slice], "records": records}

    def add_up(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        docs = docs.sort_by("start")
        fields = arrays.unpack_records(
            responses["records"].combine_chunks(), self._answer_widths()
        )
        values = np.empty_like(fields[:-1])
        for level_values, results in zip(values, fields[:-1], strict=True):
            level_values[fields[-1]] = results
        scores = self.model.value.log_probabilities(values, docs["n_tokens"].to_numpy())
        return docs.drop_columns(["block", "start"]).append_column(
            "score", pa.array(scores)
        )


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model: broadcast shard metadata and the shards' total size in bytes."""

    shards: Broadcast
    stored_bytes: int

    @classmethod
    def fit(
        cls,
        vocabulary: Vocabulary,
        encoded_df: DataFrame,
        smoothing: Smoothing = Smoothing(),
        shard_tokens: int = SHARD_TOKENS,
        passes: int = 2,
    ) -> "NgramModel":
        """Count all n-grams in the encoded documents that ``vocabulary`` was built from.

        ``shard_tokens`` and ``passes`` do not affect scores. ``shard_tokens`` bounds task memory.
        ``passes`` bounds disk usage: each pass builds some shards and frees its shuffle files.
        """
        spark = encoded_df.sparkSession
        num_tokens = vocabulary.unigrams.total
        if (encoded_df.agg(F.sum("n_tokens")).first()[0] or 0) != num_tokens:
            raise ValueError(
                "The model must be fitted on the documents of its vocabulary"
            )
        encoded_df = encoded_df.select("block", "n_tokens", "ids")
        shard_size = max(
            min(shard_tokens, num_tokens // (2 * SHUFFLE_PARTITIONS.read(spark))), 2
        )
        model_dir = files.qualified_uri(
            spark, f"{get_scratch_dir(spark)}/ngrams-{uuid.uuid4().hex}"
        )
        shards = ShardedModel(
            model_dir, num_tokens // shard_size + 1, smoothing, vocabulary.unigrams
        )
        min_count = max(shard_size, math.ceil(num_tokens / MAX_HEAVY_CONTEXTS))
        heavy_contexts = tuple(_find_heavy_contexts(encoded_df, shards, min_count))
        model = spark.sparkContext.broadcast(replace(shards, heavy=heavy_contexts))
        size_dfs = [
            _build_shards(encoded_df, model, part, passes) for part in range(passes)
        ]
        return cls(
            model, reduce(DataFrame.union, size_dfs).agg(F.sum("bytes")).first()[0]
        )

    def score(self, encoded_df: DataFrame, passes: int = 4) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, unigram_score, score) for each document.

        ``encoded_df`` must be the complete, unfiltered output of ``encode``. Both scores are log10
        probabilities of the text. A null or empty text consists of just the end token. A model
        fitted on an empty corpus assigns probability 1 to every text. Each of the ``passes``
        scores a subset of the documents and frees its shuffle files.
        """
        (max_position,) = encoded_df.agg(F.max(col("start") + col("n_tokens"))).first()
        exchange = _ScoringExchange(
            self.shards, arrays.min_byte_width(max_position or 0)
        )

        def score_pass(docs: DataFrame) -> DataFrame:
            requests_df = map_partitions(
                docs.select("block", "start", "n_tokens", "ids"),
                exchange.ask,
                "shard bigint, block bigint, records binary",
            )
            # Any task can open any shard, so Spark can safely split skewed partitions.
            routed_df = requests_df.hint("rebalance", "shard").sortWithinPartitions(
                "shard"
            )
            responses_df = map_partitions(
                routed_df, exchange.answer, "block bigint, records binary"
            )
            return store(
                docs.drop("ids")
                .groupBy("block")
                .cogroup(responses_df.groupBy("block"))
                .applyInArrow(
                    lambda docs, responses: exchange.add_up(docs, responses),
                    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, "
                    "score double",
                )
            )

        pass_id = pmod(shiftright("block", 32) + col("block") % 2**32, passes)
        return reduce(
            DataFrame.union,
            [score_pass(encoded_df.where(pass_id == n)) for n in range(passes)],
        )
