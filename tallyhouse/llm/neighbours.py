"""Approximate nearest neighbour search by cosine similarity, using collision-counting LSH.

Implements the query-aware scheme of Huang et al., "Query-Aware Locality-Sensitive Hashing for
Approximate Nearest Neighbor Search" (2015). The index holds one sorted array per random projection.
Each query centres a window on its own projection in every array and widens the windows
incrementally, which replaces rehashing with wider buckets (virtual rehashing). The exact cosine
similarity is computed only for vectors that fall into enough windows.

Vectors are hash-partitioned into shards together with their keys, so duplicate vectors do not cause
skew, and every query block searches every shard. Shards are processed in waves of increasing size.
A query's results so far bound its radius in later waves, so most shards return no matches for it.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import named, ship_package
from tallyhouse.llm.vectors import Vectors, is_valid_vector
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

# Window half-width as a multiple of the radius. Best separates near from slightly farther vectors.
_HALF_WINDOW = 1.2
_INITIAL_RADIUS = 0.125
_RADIUS_GROWTH = 1.3
_WAVE_GROWTH = 8
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Configuration for the collision-counting search.

    `recall` is the minimum probability that a true neighbour is verified. More `projections` make
    collision counting more expensive but leave fewer false positives to verify. `shard_rows` and
    `query_block_rows` bound the memory used per task.
    """

    projections: int = 128
    recall: float = 0.97
    shard_rows: int = 16_384
    query_block_rows: int = 16_384
    seed: int = 0

    @property
    def collision_threshold(self) -> int:
        """The collision count that a vector at the radius reaches with probability `recall`."""
        probability = 2 * NormalDist().cdf(_HALF_WINDOW) - 1
        expected = self.projections * probability
        collisions = NormalDist(expected, math.sqrt(expected * (1 - probability)))
        return max(1, math.floor(collisions.inv_cdf(1 - self.recall)))


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    search: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Return the approximate top k per `query_id`, with `rank`, `vec_id` and exact cosine `score`.

    Keys are integers, and a query never matches its own key. Ties go to the smaller key. If there
    are fewer than k candidates, all are returned. Rows with a null key or an invalid vector (one
    with no direction) are ignored, and vectors of different dimensions are not compared. Rows that
    share a key count as one item, which takes the highest score among them.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(queries.sparkSession)
    query_df, num_blocks = _hash_partition_vectors(
        queries, key, vector, search.query_block_rows
    )
    index_df, num_shards = _hash_partition_vectors(
        candidates, key, vector, search.shard_rows
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _MATCH_SCHEMA.empty_table()
        return _ShardIndex(shard, search).matches(block, k)

    def search_shards(bounded_df: DataFrame, start: int, end: int) -> DataFrame:
        by_shard = bounded_df.selectExpr(
            "*", f"explode(sequence({start}, {end - 1})) AS shard"
        )
        by_block = index_df.filter(f"part >= {start} AND part < {end}").selectExpr(
            "key AS vec_id",
            "vector AS candidate",
            "dimension AS size",
            "part AS shard",
            f"explode(sequence(0, {num_blocks - 1})) AS block",
        )
        return (
            by_shard.groupBy("dimension", "shard", "part")
            .cogroup(by_block.groupBy("size", "shard", "block"))
            .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        )

    top_k = _select_top_k(
        search_shards(query_df.withColumn("floor", F.lit(-math.inf)), 0, 1), k
    )
    next_shard = 1
    while next_shard < num_shards:
        top_k, end = materialize(top_k), min(num_shards, next_shard * _WAVE_GROWTH)
        min_scores = top_k.filter(f"rank = {k}").selectExpr(
            "query_id AS key", "score AS floor"
        )
        bounded_df = join_dimension(query_df, min_scores, "key").fillna(
            {"floor": -math.inf}
        )
        top_k = _select_top_k(
            top_k.drop("rank").union(search_shards(bounded_df, next_shard, end)), k
        )
        next_shard = end
    return top_k


def _hash_partition_vectors(
    df: DataFrame, key: str, vector: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Return the materialized distinct valid rows, hashed into `part`, and the partition count."""
    num_partitions = df.count() // partition_rows + 1
    vectors_df = df.select(
        named(key).cast("long").alias("key"), named(vector).alias("vector")
    )
    valid_df = vectors_df.filter(
        F.isnotnull("key") & is_valid_vector(F.col("vector"))
    ).distinct()
    partition_sql = f"int(pmod(xxhash64(key, vector), {num_partitions})) AS part"
    return (
        materialize(
            valid_df.selectExpr("*", "size(vector) AS dimension", partition_sql)
        ),
        num_partitions,
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    scores = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


class _ShardIndex:
    """In-memory index of one shard's vectors, sorted along each projection."""

    def __init__(self, shard: pa.Table, search: CollisionSearchConfig) -> None:
        self.keys = shard["vec_id"].to_numpy()
        self.vectors = Vectors.of(shard["candidate"])
        self.threshold = search.collision_threshold
        shape = search.projections, self.vectors.rows.shape[1]
        self.directions = np.random.default_rng(search.seed).standard_normal(shape)
        projected = self.directions @ self.vectors.units().T
        order = projected.argsort(axis=1)
        # Concatenate the arrays, offset into disjoint ranges so one binary search covers them all.
        self.extent = np.linalg.norm(self.directions, axis=1).max() + 1
        self.origins = 3 * self.extent * np.arange(search.projections)
        self.positions = (
            np.take_along_axis(projected, order, 1) + self.origins[:, None]
        ).ravel()
        self.members = order.ravel()

    def matches(self, query_block: pa.Table, k: int) -> pa.Table:
        """Return up to k nearest vectors per query, each scoring at least the query's `floor`."""
        queries = Vectors.of(query_block["vector"])
        keys = query_block["key"].to_numpy()
        query_args = zip(
            range(len(keys)), keys, query_block["floor"].to_numpy(), strict=True
        )
        vec_ids, scores = zip(
            *(self._nearest(queries, *args, k) for args in query_args)
        )
        query_ids = np.repeat(keys, [len(ids) for ids in vec_ids])
        return pa.table(
            [query_ids, np.concatenate(vec_ids), np.concatenate(scores)],
            schema=_MATCH_SCHEMA,
        )

    def _edges(self, points: np.ndarray) -> list[int]:
        clipped = points.clip(-self.extent, self.extent)
        return self.positions.searchsorted(clipped + self.origins).tolist()

    def _nearest(
        self, queries: Vectors, row: int, key: int, min_score: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Widen the windows until the radius covers the k-th verified vector or `min_score`."""
        centre = self.directions @ queries.rows[row] / queries.lengths[row]
        starts = ends = self._edges(centre)
        collisions = np.zeros(len(self.keys), np.int64)
        unverified = self.keys != key
        vec_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = _INITIAL_RADIUS
        while unverified.any():
            lower = self._edges(centre - _HALF_WINDOW * radius)
            upper = self._edges(centre + _HALF_WINDOW * radius)
            new_hits = [self.members[a:b] for a, b in zip(lower + ends, starts + upper)]
            collisions += np.bincount(
                np.concatenate(new_hits), minlength=len(self.keys)
            )
            starts, ends = lower, upper

            candidates = np.flatnonzero(unverified & (collisions >= self.threshold))
            unverified[candidates] = False
            vec_ids = np.append(vec_ids, self.keys[candidates])
            scores = np.append(scores, queries.cosines(row, self.vectors, candidates))
            vec_ids = vec_ids[scores >= min_score]
            scores = scores[scores >= min_score]
            ranked = np.lexsort((vec_ids, -scores))
            top_k = ranked[
                np.sort(np.unique(vec_ids[ranked], return_index=True)[1])[:k]
            ]
            vec_ids, scores = vec_ids[top_k], scores[top_k]

            min_score = scores[-1] if len(vec_ids) == k else min_score
            max_radius = math.sqrt(max(0, 2 - 2 * min_score))
            if max_radius <= radius:
                break
            radius = min(radius * _RADIUS_GROWTH, max_radius)
        return vec_ids, scores
