"""Candidate pair generation for a set-similarity join across connected components.

The prefix filter follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Each set's shingles are sorted by ascending frequency. The overlap of two sets is at most
the length of either suffix starting at their first shared shingle. This gives an upper bound on
the partner's size, stored as ``reach`` for each shingle in a set. Shingles exclusive to one
component sort first, which prunes most sets entirely.

The bitmap filter follows Sandes et al., "Bitmap Filter" (2020): each shingle toggles one bit of
its set's bitmap, so the Hamming distance between two bitmaps is a lower bound on the size of the
sets' symmetric difference. Shingles exclusive to one component can never match. They are counted
in ``own`` and excluded from the bitmap, where they would cancel out other bits.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    min_by,
    row_number,
    struct,
)

from shoptrail.llm import arrays
from shoptrail.llm.batches import Columns, map_text_chunks
from shoptrail.llm.shingles import ShingleSets
from shoptrail.llm.tables import ROW_BYTES, broadcast_if_small, store

_SIZE_FILTER_SQL = "partner_size <= least(size, reach) AND size <= partner_reach"

_BITMAP_WORDS = 8


def _build_postings(width: int, chunk: pa.RecordBatch) -> Columns:
    shingle_sets = ShingleSets.of(chunk["text"], width)
    id_columns = {
        name: np.repeat(chunk[name], shingle_sets.sizes)
        for name in ("node", "component")
    }
    sizes = np.repeat(shingle_sets.sizes, shingle_sets.sizes)
    return {**id_columns, "size": sizes, "shingle": shingle_sets.hashes.view(np.int64)}


def _bitmap_signature() -> Column:
    """Aggregate shingles into a bitmap of 64-bit words, toggling one bit per shingle."""
    word_index = f"pmod(shiftright(shingle, 6), {_BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    return array(
        *(
            expr(f"bit_xor(if({word_index} = {n}, {bit_mask}, 0))")
            for n in range(_BITMAP_WORDS)
        )
    )


def _passes_bitmap_filter(threshold_percent: int) -> Column:
    min_distance = expr("own + partner_own") + expr(
        " + ".join(
            f"bit_count(bitmap[{n}] ^ partner_bitmap[{n}])"
            for n in range(_BITMAP_WORDS)
        )
    )
    return min_distance * (100 + threshold_percent) <= expr("size + partner_size") * (
        100 - threshold_percent
    )


def _build_prefix_index(
    texts: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Return (shingle, node, component, size, reach, own, bitmap) for each prefix shingle.

    A prefix shingle is one that could be a set's first match with a similar set.
    """
    postings = store(
        map_text_chunks(
            texts,
            partial(_build_postings, width),
            "shingle bigint, node bigint, component bigint, size bigint",
        )
    )
    shingle_stats = store(
        postings.groupBy("shingle").agg(
            count("*").alias("sets"),
            (F.min("component") < F.max("component")).alias("crosses"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
    )
    unique_counts = shingle_stats.where("sets = 1").groupBy("node", "size").count()
    pruned_nodes = store(
        unique_counts.where(
            f"100 * (size - count) < {threshold_percent} * size"
        ).select("node")
    )
    shared_shingles = broadcast_if_small(
        shingle_stats.where("crosses").select("shingle", "sets")
    )
    shared_postings = postings.join(
        broadcast_if_small(pruned_nodes), "node", "left_anti"
    ).join(shared_shingles, "shingle")
    bitmaps = shared_postings.groupBy("node").agg(
        (F.min("size") - count("*")).alias("own"), _bitmap_signature().alias("bitmap")
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(desc("sets"), "shingle")
    return store(
        shared_postings.withColumn(
            "rest", row_number().over(by_frequency_desc).cast("bigint")
        )
        .withColumn(
            "reach",
            expr(f"rest * {100 + threshold_percent} DIV {threshold_percent} - size"),
        )
        .where(f"100 * reach >= {threshold_percent} * size")
        .join(bitmaps, "node")
        .select("shingle", "node", "component", "size", "reach", "own", "bitmap")
    )


@dataclass(frozen=True)
class PrefixFilter:
    """A prefix index and the candidate matches between nodes and other components.

    ``leads`` has one row per node, shingle and candidate component. ``partner`` is the component's
    smallest set indexed under that shingle, and ``has_more`` flags whether there are others.
    Matching by component first avoids self-joining a large cluster of near duplicates.
    """

    leads: DataFrame
    index: DataFrame
    percent: int

    @classmethod
    def over(
        cls, texts: DataFrame, width: int, threshold_percent: int
    ) -> "PrefixFilter":
        """Build the filter from (node, component, text) rows for a Jaccard similarity threshold."""
        prefixes = _build_prefix_index(texts, width, threshold_percent)
        # The partner is the smaller set of a pair, so its reach must be at least its own size.
        partner_columns = [
            "shingle",
            "partner",
            *(f"partner_{name}" for name in prefixes.columns[2:]),
        ]
        index = prefixes.where("reach >= size").toDF(*partner_columns)
        component_summaries = store(
            index.groupBy("shingle", "partner_component").agg(
                min_by("partner", struct("partner_size", "partner")).alias("partner"),
                F.min("partner_size").alias("partner_size"),
                F.max("partner_reach").alias("partner_reach"),
                F.min("partner_own").alias("partner_own"),
                F.min("partner_bitmap").alias("partner_bitmap"),
                (count("*") > 1).alias("has_more"),
            )
        )
        candidates = (
            prefixes.join(
                broadcast_if_small(component_summaries, 3 * ROW_BYTES), "shingle"
            )
            .where(f"component <> partner_component AND {_SIZE_FILTER_SQL}")
            .where(col("has_more") | _passes_bitmap_filter(threshold_percent))
            .drop(
                "component",
                "partner_size",
                "partner_reach",
                "partner_own",
                "partner_bitmap",
            )
        )
        return cls(store(candidates), index, threshold_percent)

    def expand(self, candidates: DataFrame) -> DataFrame:
        """Expand a subset of ``leads`` into its remaining (node, partner) candidate pairs."""
        return (
            candidates.withColumnRenamed("partner", "smallest")
            .join(self.index, ["shingle", "partner_component"])
            .where(f"partner <> smallest AND {_SIZE_FILTER_SQL}")
            .where(_passes_bitmap_filter(self.percent))
            .select("node", "partner")
            .distinct()
        )
