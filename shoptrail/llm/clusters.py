"""Connected components that are updated incrementally as edges are added."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shoptrail.llm.batches import Columns, coalesce_batches, map_partitions
from shoptrail.llm.tables import broadcast_if_small, store
from shoptrail.operators.components import connected_components

# Approximate limit on the number of edges that a task contracts at a time.
LINKS_PER_TASK = 1_000_000


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Contract each batch of edges into star graphs with the same connected components."""
    for batch in coalesce_batches(batches, LINKS_PER_TASK):
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        nodes, edges = np.unique(endpoints, return_inverse=True)
        edges = edges.reshape(2, -1)
        parents = np.arange(len(nodes))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
            edges = parents[edges]
        yield {"node": nodes, "partner": nodes[parents]}


@dataclass(frozen=True)
class Clusters:
    """A materialized (node, component) mapping. A node without edges is its own component."""

    members: DataFrame | None = None

    def label(
        self, df: DataFrame, node: str = "node", name: str = "component"
    ) -> DataFrame:
        """Add a column with the component ID of each row's node."""
        if self.members is None:
            return df.withColumn(name, col(node))
        labelled_df = df.join(self.members.toDF(node, name), node, "left")
        return labelled_df.withColumn(name, coalesce(name, node))

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose node and partner are in different components."""
        labelled_df = self.label(self.label(pairs, "node", "_own"), "partner", "_other")
        return labelled_df.where("_own <> _other").drop("_own", "_other")

    def joined_by(self, edges: DataFrame) -> "Clusters":
        """Return the clusters after adding (node, partner) edges.

        Each task first contracts its edges locally, which avoids most iterations on long chains.
        """
        edges = store(edges.select("node", "partner"))
        if edges.isEmpty():
            return self
        if self.members is not None:
            edges = edges.union(self.members)
        coalesced_edges = edges.coalesce(edges.count() // LINKS_PER_TASK + 1)
        star_edges = map_partitions(
            coalesced_edges, _contract_edges, "node bigint, partner bigint"
        )
        return Clusters(broadcast_if_small(connected_components(star_edges)))
