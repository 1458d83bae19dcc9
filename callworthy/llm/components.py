"""Distributed connected components, computed without collecting the graph on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from callworthy.functions.matrices import to_vector
from callworthy.llm.grouping import skew_join_condition
from callworthy.runtime import IntermediateStore, materialise

# Number of edges a task buffers before contracting them.
LINKS_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest ID in its component.

    Roots have no row of their own. Edges always point to the smaller ID. Each iteration partitions the edges by source
    node, contracts each partition into stars, and applies pointer jumping. Edges are never grouped by target node, so
    a giant component stays distributed. Only the latest iteration's edges are retained.
    """
    src, dst = edges.columns
    edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    store = IntermediateStore(edges.sparkSession)
    while True:
        by_node = edges.select(
            *(col(name).cast("long") for name in edges.columns)
        ).repartition("node")
        with store.step():
            edges = materialise(
                by_node.sortWithinPartitions("node").mapInArrow(
                    _contract_partition, "node long, root long"
                )
            )
        endpoints = edges.unionByName(
            edges.select(col("root").alias("node")), allowMissingColumns=True
        )
        # Convergence check: in a star forest, each source node appears in exactly one edge.
        unconverged = (
            endpoints.groupBy("node")
            .agg(F.min("root").alias("next"), count("*").alias("n_links"))
            .where(col("next").isNotNull() & (col("n_links") > 1))
            .select(col("node").alias("target"), "next")
        )
        if unconverged.isEmpty():
            return edges
        joined = edges.join(unconverged, skew_join_condition("root", "target"), "left")
        edges = joined.select("node", coalesce("next", "root").alias("root"))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_IN_MEMORY:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite edges so each node points directly to the smallest ID in its component, preserving connectivity."""
    nodes, endpoints = np.unique(
        [to_vector(edges["node"]), to_vector(edges["root"])], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})
