"""Connected components of a graph given as a table of edges.

Each iteration merges the edges within every partition into stars, then applies the large-star and small-star steps
of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which shorten the remaining cross-partition
paths geometrically. The steps are aggregations and joins, so a high-degree node does not overload a single task.
Every iteration is materialized, which truncates the lineage and makes a lost executor cost at most one iteration.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    when,
)

from plumehouse.operators.joins import join_skew_aware
from plumehouse.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def with_node_ids(nodes: DataFrame) -> DataFrame:
    """Add a unique `node` id to each row and materialize the result, so recomputation cannot change the ids."""
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add `component` to `nodes`: the smallest `node` id reachable through the edges (`node`, `other`)."""
    current_edges = materialize(_canonicalise_edges(edges))
    while True:
        num_partitions = max(1, math.ceil(current_edges.count() / edges_per_task))
        partitioned = current_edges.repartitionByRange(num_partitions, "node", "other")
        current_edges = materialize(
            partitioned.mapInArrow(_star_builder(), "node bigint, other bigint")
        )
        if num_partitions == 1 or _are_disjoint_stars(current_edges):
            break
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return (
        nodes.join(current_edges, "node", "left")
        .withColumn("component", coalesce("other", "node"))
        .drop("other")
    )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger endpoint to its smaller one, and deduplicate."""
    endpoints = ("node", "other")
    non_loops = edges.filter(col("node") != col("other"))
    return non_loops.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("other")
    ).distinct()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its lowest neighbour."""
    lowest = _lowest_neighbours(edges).withColumnRenamed("node", "other")
    joined = join_skew_aware(edges, lowest, ["other"], "left")
    return joined.select("node", coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the lowest of them."""
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    joined = join_skew_aware(edges, _lowest_neighbours(edges), ["node"])
    return _canonicalise_edges(
        joined.select(source_node.alias("node"), col("lowest").alias("other"))
    )


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_down").alias("points_down"), count("*").alias("links")
    )
    return degrees.filter((col("points_down") == 1) & (col("links") > 1)).isEmpty()


def _star_builder() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return the `mapInArrow` function. Nested functions are pickled by value, so executors don't need this package."""

    def merge_into_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not edges:
            return
        nodes, endpoints = np.unique(np.hstack(edges).ravel(), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_leaf = root != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[is_leaf], nodes[root[is_leaf]]], names=["node", "other"]
        )

    return merge_into_stars
