"""Connected components that scale to graphs with long paths and high-degree nodes.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), so the number of iterations grows logarithmically with
component size. Between iterations, each task also runs path compression on bounded edge batches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

MAX_EDGES_PER_BATCH = 500_000


def connected_components(
    edges_df: DataFrame, batch_size: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Label each `node` with its `root`, the minimum node in its component. Roots are omitted.

    `edges_df` must have two non-null columns of the same type.
    """
    directed_df = materialize(
        _orient_edges(edges_df.toDF("a", "b"), "a", "b").distinct()
    )
    # Path compression is more effective on full batches, so use as few partitions as possible.
    num_partitions = directed_df.count() // batch_size + 1
    while True:
        directed_df = materialize(
            _compress_paths_in_batches(directed_df.coalesce(num_partitions), batch_size)
        )
        if _has_converged(directed_df):
            return directed_df
        directed_df = _small_star(_large_star(directed_df))


def cluster_members(pairs_df: DataFrame, member_column: str, via: str) -> DataFrame:
    """Cluster the values of `member_column` that share a `via` value, directly or transitively.

    Returns each distinct member with its `cluster_id` (the minimum member) and `cluster_size`. A
    null `via` creates no edge. Members sharing a `via` value are connected to their minimum member
    rather than pairwise, and isolated members are excluded from the graph.
    """
    hubs_df = (
        pairs_df.filter(F.isnotnull(via))
        .groupBy(via)
        .agg(F.min(member_column).alias("hub"), F.max(member_column).alias("last"))
        .filter("hub <> last")
    )
    roots_df = connected_components(
        join_dimension(pairs_df, hubs_df, via, "inner").select(member_column, "hub")
    )
    sizes_df = roots_df.groupBy("root").agg(F.expr("count(*) + 1 AS size"))
    clusters_df = join_dimension(roots_df, sizes_df, "root").unionByName(
        sizes_df.withColumn("node", F.col("root"))
    )
    return (
        pairs_df.select(F.col(member_column).alias("node"))
        .distinct()
        .join(clusters_df, "node", "left")
        .selectExpr("node", "coalesce(root, node)", "coalesce(size, 1)")
        .toDF(member_column, "cluster_id", "cluster_size")
    )


def _orient_edges(edges_df: DataFrame, src: str, dst: str) -> DataFrame:
    """Direct each edge from the larger `node` to the smaller `root`, dropping self-loops."""
    return edges_df.filter(f"{src} <> {dst}").selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    )


def _get_min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each node's incoming edges to its minimum root, if it has one."""
    min_roots_df = _get_min_roots(edges_df).withColumnRenamed("node", "root")
    return (
        join_dimension(edges_df, min_roots_df, "root")
        .selectExpr("node", "nvl(least, root) AS root")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    rewired_df = join_dimension(edges_df, _get_min_roots(edges_df), "node").selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )
    return rewired_df.distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has outgoing edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, leaving, arriving)"
    )
    is_unconverged = F.expr("sum(leaving) + max(arriving) > 1 AS unsettled")
    return endpoints_df.groupBy("id").agg(is_unconverged).filter("unsettled").isEmpty()


def _compress_paths_in_batches(edges_df: DataFrame, batch_size: int) -> DataFrame:
    """Within each batch of edges, point every node directly to the minimum reachable node."""

    def compress_batch(batch: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(batch["node"].chunks + batch["root"].chunks)
        node_ids = pc.unique(endpoints).sort()
        src, dst = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
        root = np.arange(len(node_ids))
        while (root[src] != root[dst]).any():
            low, high = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(node_ids)))
        return pa.record_batch(
            {"node": node_ids.take(non_roots), "root": node_ids.take(root[non_roots])}
        )

    def compress_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for record_batch in record_batches:
            buffer.append(record_batch)
            if sum(map(len, buffer)) >= batch_size:
                yield compress_batch(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield compress_batch(pa.Table.from_batches(buffer))

    return edges_df.mapInArrow(compress_partition, edges_df.schema.toNullable())
