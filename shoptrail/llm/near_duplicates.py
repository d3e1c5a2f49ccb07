"""Near-duplicate document detection using MinHash and an LSH forest.

1. Documents with identical shingle sets are deduplicated into a single node.
2. The forest generates candidate neighbours for each node by longest common prefix.
3. Candidates are verified against their full shingle sets, nearest first. Pairs already in the
   same connected component are skipped, so n near duplicates take about 2n comparisons.
4. The forest does not generate every pair in a crowded region (an oversized LSH bucket). If such
   a region still spans several components, an exact prefix filter finds the remaining edges.
"""

from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    desc,
    inline,
    isnull,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from shoptrail.llm.batches import Columns, map_text_chunks, sanitized_text
from shoptrail.llm.clusters import Clusters
from shoptrail.llm.lsh_forest import Forest
from shoptrail.llm.prefix_filter import PrefixFilter
from shoptrail.llm.shingles import ShingleSets, filter_similar_pairs
from shoptrail.llm.tables import (
    broadcast_if_small,
    join_by_key,
    row_key,
    unused_column_name,
    store,
)
from shoptrail.sources.workspace import temporary_tables

# Candidates per node to verify in the first round, which makes most of the others redundant.
_NEAREST_NEIGHBOURS = 2


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75
    forest: Forest = field(default_factory=Forest)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and percent must lie between 1 and 100"
            )


def _compute_sketches(similarity: SimilaritySettings, chunk: pa.RecordBatch) -> Columns:
    shingle_sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
    return {
        "key": chunk["key"],
        "size": shingle_sets.sizes,
        "fingerprint": shingle_sets.fingerprints(),
        "paths": similarity.forest.paths(shingle_sets),
    }


def _deduplicate_shingle_sets(sketches_df: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with a node id and its smallest document key."""
    return store(
        sketches_df.where("size > 0")
        .groupBy("fingerprint", "size")
        .agg(_first_key(), any_value("paths").alias("paths"))
        .withColumn("node", monotonically_increasing_id())
    )


def _first_key() -> Column:
    return min_by("key", struct(isnull("key.doc_id"), "key")).alias("key")


def _cluster_similar_sets(
    docs: DataFrame, sets_df: DataFrame, similarity: SimilaritySettings
) -> Clusters:
    """Group similar shingle sets into connected components."""
    shingle_words = similarity.shingle_words
    percent = similarity.percent
    entries_df = store(similarity.forest.neighbours(sets_df, percent))
    depth_window = Window.partitionBy("node").orderBy(desc("depth"), "partner")
    candidates_df = store(
        entries_df.select("node", inline("partners"))
        .groupBy("node", "partner")
        .agg(F.sum("depth").alias("depth"))
        .withColumn("nearest", row_number().over(depth_window) <= _NEAREST_NEIGHBOURS)
    )
    nodes_df = (
        entries_df.select("node").union(candidates_df.select("partner")).distinct()
    )
    keys_df = store(sets_df.select("node", "key").join(nodes_df, "node"))
    joined_df = join_by_key(
        docs.select("doc_id", "text"), broadcast_if_small(keys_df), "inner"
    )
    texts_df = store(
        joined_df.select("node", sanitized_text()).dropDuplicates(["node"])
    )

    def verify_and_merge(clusters: Clusters, pairs_df: DataFrame) -> Clusters:
        pairs_df = store(pairs_df.select("node", "partner"))
        if pairs_df.isEmpty():
            return clusters
        return clusters.joined_by(
            filter_similar_pairs(pairs_df, texts_df, shingle_words, percent)
        )

    clusters = verify_and_merge(Clusters(), candidates_df.where("nearest"))
    clusters = verify_and_merge(
        clusters, clusters.apart(candidates_df.where("NOT nearest"))
    )

    crowded_df = clusters.label(entries_df.where("crowded").select("region", "node"))
    is_mixed = (F.min("component") < F.max("component")).alias("mixed")
    mixed_df = store(
        crowded_df.groupBy("region").agg(is_mixed).where("mixed").select("region")
    )
    if mixed_df.isEmpty():
        return clusters
    pending_df = (
        crowded_df.join(broadcast_if_small(mixed_df), "region")
        .select("node")
        .distinct()
    )
    pending_texts_df = texts_df.join(
        broadcast_if_small(store(pending_df)), "node", "left_semi"
    )
    prefix_filter = PrefixFilter.over(
        clusters.label(pending_texts_df), shingle_words, percent
    )
    if prefix_filter.leads.isEmpty():
        return clusters
    clusters = verify_and_merge(
        clusters, prefix_filter.leads.select("node", "partner").distinct()
    )
    return verify_and_merge(
        clusters,
        prefix_filter.expand(clusters.apart(prefix_filter.leads.where("has_more"))),
    )


def _assign_representatives(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Materialise (key, size, keeper) per document; ``keeper`` is its cluster's smallest key."""
    with temporary_tables(docs.sparkSession) as store_result:
        sketches_df = store(
            map_text_chunks(
                docs.select(row_key(), "text"),
                partial(_compute_sketches, similarity),
                "key struct<doc_id: bigint, digest: bigint>, size bigint, fingerprint binary, "
                "paths binary",
            )
        )
        sets_df = _deduplicate_shingle_sets(sketches_df)
        members_df = _cluster_similar_sets(docs, sets_df, similarity).label(
            sets_df.select("fingerprint", "node", "key")
        )
        min_keys_df = store(
            members_df.groupBy("component").agg(_first_key().alias("keeper"))
        )
        representatives_df = members_df.join(min_keys_df, "component").select(
            "fingerprint", "keeper"
        )
        return store_result(
            sketches_df.join(representatives_df, "fingerprint", "left").select(
                "key", "size", coalesce("keeper", "key").alias("keeper")
            )
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each document.

    ``component_id`` is the smallest doc_id in the document's connected component, or null if all
    of its ids are null. A null or blank text has no shingles and matches nothing. Rows with null
    or duplicate ids are matched on their text like any other row.
    """
    return _assign_representatives(docs, similarity).selectExpr(
        "key.doc_id", "size AS n_shingles", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each cluster of near duplicates.

    Null ids sort last and a row hash breaks ties between equal ids, so exactly one of a set of
    duplicate rows is kept. Documents without words are only deduplicated against rows with the
    same key.
    """
    duplicate_keys_df = store(
        _assign_representatives(docs, similarity)
        .groupBy("key", (col("key") == col("keeper")).alias("stays"))
        .count()
        .where("count > 1 OR NOT stays")
    )
    unique_df = join_by_key(
        docs, broadcast_if_small(duplicate_keys_df.select("key")), "left_anti"
    )
    tied_keys_df = duplicate_keys_df.where("stays").select("key")
    if tied_keys_df.isEmpty():
        return unique_df
    rank_col = unused_column_name(docs)
    dedup_window = Window.partitionBy(row_key()).orderBy(xxhash64(to_json(struct("*"))))
    return unique_df.union(
        join_by_key(docs, broadcast_if_small(tied_keys_df), "left_semi")
        .withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )
