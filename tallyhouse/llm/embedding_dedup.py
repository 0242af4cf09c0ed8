"""Exact near-duplicate detection for embeddings, using int8 quantization to find candidates.

Each unit vector u is quantized to integers in [-127, 127] times a scale, where e(u) is the norm of
the quantization error. By Cauchy-Schwarz, the cosine similarity of u and v is at most their
quantized dot product plus e(u) + e(v) + e(u)e(v). Codes are multiplied tile by tile, and only pairs
whose upper bound reaches the threshold are verified in double precision. Only these candidates'
vectors are shuffled at full precision.

To reduce the number of tiles, each vector is assigned to the cell of its nearest centroid. It is
replicated to a higher-numbered cell, as a `visitor`, only if it is close enough to the boundary to
have a duplicate on the other side. The choice of centroids does not affect the result, and
well-clustered vectors need less replication.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    iter_bounded_slices,
    build_list_array,
    map_groups,
    named,
    ship_package,
)
from tallyhouse.llm.tiles import TILE_KEYS, assign_to_tiles, union_components
from tallyhouse.llm.vectors import Vectors, is_valid_vector
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

THRESHOLD = 0.95
BLOCK_ROWS = 8_192
MAX_CENTROIDS = 4_096

_CHUNK_ROWS = 128
_VERIFY_BATCH_ELEMENTS = 1 << 20
_ASSIGN_BATCH_ELEMENTS = 1 << 18
# Well above the rounding error of the few floating-point operations used to compute a bound.
_ROUNDING_TOLERANCE = 1e-5


class QuantizedVectors(NamedTuple):
    """Unit vectors quantized to int8, with a scale and quantization error norm per vector."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> Self:
        """Quantize the rows of a matrix."""
        scale = abs(unit_vectors).max(axis=1, keepdims=True) / 127
        codes = np.rint(unit_vectors / scale).astype(np.int8)
        return cls(
            codes, scale.ravel(), np.linalg.norm(unit_vectors - codes * scale, axis=1)
        )

    def possible_pairs(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (left, right) row pairs whose similarity may reach the threshold."""
        # Float matmul is much faster than integer matmul, and exact while sums fit the mantissa.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        scale = self.scale.astype(dtype)
        margin = (1 + self.error).astype(dtype)
        right_codes = self.codes[right].astype(dtype).T
        for start in range(0, len(left), _CHUNK_ROWS):
            chunk = left[start : start + _CHUNK_ROWS]
            bound = self.codes[chunk].astype(dtype) @ right_codes
            bound *= scale[chunk, None]
            bound *= scale[right]
            bound += np.outer(margin[chunk], margin[right])
            left_idx, right_idx = np.divmod(
                np.flatnonzero(bound >= 1 + threshold - _ROUNDING_TOLERANCE), len(right)
            )
            yield chunk[left_idx], right[right_idx]


def find_embedding_duplicates(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link rows with cosine similarity of at least `threshold` into connected components.

    Returns the key, `n_links` (number of other rows linked directly), `component_id` (minimum key
    in the component) and `kept` (whether the row has that key). Identical vectors are compared once
    and count as linked. Vectors with no direction or with different dimensions are not linked.
    Duplicate rows and keys are preserved in the output. Rows with a null key are linked but are
    never marked `kept`.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine, from -1 to 1")
    keyed_vectors = embeddings.select(
        named(key).alias("key"), named(vector).alias("vector")
    )
    distinct_vectors = materialize(
        keyed_vectors.filter(is_valid_vector(F.col("vector")))
        .groupBy("vector")
        .agg(F.min("key").alias("least"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = materialize(_find_similarity_edges(distinct_vectors, threshold, block_rows))
    components = (
        distinct_vectors.join(
            connected_components(edges.select("node", "root")), "node", "left"
        )
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    component_ids = components.groupBy("root").agg(F.min("least").alias("name"))
    assignments = join_dimension(components, component_ids, "root").select(
        "vector", "name", "links", "copies"
    )
    return join_dimension(keyed_vectors, assignments, "vector").select(
        F.col("key").alias(key),
        F.expr("nvl(links, 0) + nvl(copies, 1) - 1 AS n_links"),
        F.expr("nvl(name, key) AS component_id"),
        F.expr("nvl(key = nvl(name, key), false) AS kept"),
    )


def _find_similarity_edges(
    distinct_vectors: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each linked `node` with its `links` count and component `root`, once per tile."""
    spark = distinct_vectors.sparkSession
    ship_package(spark)
    centroids = spark.sparkContext.broadcast(
        _sample_centroids(distinct_vectors, block_rows)
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _assign_to_cells(batch, centroids.value, threshold)

    cell_members = distinct_vectors.select("node", "vector").mapInArrow(
        assign_batches,
        "node long, cell long, visitor boolean, codes array<tinyint>, scale double, error double",
    )
    tiles = assign_to_tiles(materialize(cell_members), block_rows).groupBy(*TILE_KEYS)
    candidates = map_groups(
        tiles,
        partial(_find_candidates, threshold),
        "cell long, low int, high int, block int, node long",
    )
    tiles = join_dimension(
        candidates, distinct_vectors.drop("least"), "node", "inner"
    ).groupBy(*TILE_KEYS)
    return map_groups(
        tiles,
        partial(_verify_candidates, threshold),
        "node long, root long, links long",
    )


def _sample_centroids(
    distinct_vectors: DataFrame, block_rows: int
) -> dict[int, np.ndarray]:
    """Sample up to `MAX_CENTROIDS` vectors by hash, normalized and grouped by dimension."""
    n_centroids = min(MAX_CENTROIDS, distinct_vectors.count() // block_rows + 1)
    sample = (
        distinct_vectors.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(n_centroids)
        .toArrow()[0]
    )
    dims = pc.list_value_length(sample).to_numpy()
    return {
        int(dim): Vectors.of(sample.filter(dims == dim)).units() for dim in set(dims)
    }


def _assign_to_cells(
    batch: pa.RecordBatch, centroids_by_dim: Mapping[int, np.ndarray], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each quantized vector once for its primary cell and once per cell it is replicated to."""
    radius = math.sqrt(2 - 2 * threshold)
    dims = pc.list_value_length(batch["vector"]).to_numpy()
    for dim in np.unique(dims).tolist():
        dim_batch = batch.filter(dims == dim)
        centroids = centroids_by_dim.get(dim, np.eye(1, dim))
        nodes = dim_batch["node"]
        for vectors in iter_bounded_slices(dim_batch["vector"], _ASSIGN_BATCH_ELEMENTS):
            unit_vectors = Vectors.of(vectors).units()
            similarity = unit_vectors @ centroids.T
            primary_cell = similarity.argmax(axis=1)
            # The distance to the boundary between two cells is margin / centroid_distance.
            margin = similarity.max(axis=1, keepdims=True) - similarity
            centroid_distance = np.sqrt(
                np.maximum(0, 2 - 2 * centroids[primary_cell] @ centroids.T)
            )
            is_eligible = np.arange(len(centroids)) >= primary_cell[:, None]
            row, cell = np.nonzero(
                is_eligible
                & (margin <= radius * centroid_distance + _ROUNDING_TOLERANCE)
            )
            codes, scale, error = QuantizedVectors.of(unit_vectors)
            columns = {
                "node": nodes.take(row),
                "cell": dim * MAX_CENTROIDS + cell,
                "visitor": cell != primary_cell[row],
            }
            quantized = pa.record_batch(
                [
                    build_list_array(np.full(len(codes), dim), codes.ravel()),
                    scale,
                    error,
                ],
                names=QuantizedVectors._fields,
            )
            for start in range(0, len(row), BLOCK_ROWS):
                chunk = slice(start, start + BLOCK_ROWS)
                assignments = {name: values[chunk] for name, values in columns.items()}
                yield pa.record_batch(
                    assignments
                    | dict(zip(QuantizedVectors._fields, quantized.take(row[chunk])))
                )
            nodes = nodes[len(vectors) :]


def _iter_candidate_pairs(
    tile: pa.Table, quantized: QuantizedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each candidate pair between the two blocks of a tile exactly once."""
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    for left_idx, right_idx in quantized.possible_pairs(left, right, threshold):
        is_canonical = (left_idx < right_idx) | (low != high)
        yield left_idx[is_canonical], right_idx[is_canonical]


def _find_candidates(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the rows of a quantized tile that may have a duplicate in the same tile."""
    quantized = QuantizedVectors(
        pc.list_flatten(tile["codes"]).to_numpy().reshape(len(tile), -1),
        tile["scale"].to_numpy(),
        tile["error"].to_numpy(),
    )
    is_candidate = np.zeros(len(tile), bool)
    for left_idx, right_idx in _iter_candidate_pairs(tile, quantized, threshold):
        is_candidate[left_idx] = is_candidate[right_idx] = True
    return tile.select([*TILE_KEYS, "block", "node"]).filter(is_candidate)


def _verify_candidates(threshold: float, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs at full precision and aggregate the matches per node."""
    vectors = Vectors.of(tile["vector"])
    copies = tile["copies"].to_numpy()
    root = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    batch_size = _VERIFY_BATCH_ELEMENTS // vectors.rows.shape[1] + 1
    for left, right in _iter_candidate_pairs(
        tile, QuantizedVectors.of(vectors.units()), threshold
    ):
        for start in range(0, len(left), batch_size):
            left_idx = left[start : start + batch_size]
            right_idx = right[start : start + batch_size]
            is_match = vectors.cosines(left_idx, vectors, right_idx) >= threshold
            left_idx = left_idx[is_match]
            right_idx = right_idx[is_match]
            np.add.at(link_counts, left_idx, copies[right_idx])
            np.add.at(link_counts, right_idx, copies[left_idx])
            root = union_components(root, left_idx, right_idx)
    node_ids = tile["node"].to_numpy()
    return pa.table(
        {"node": node_ids, "root": node_ids[root], "links": link_counts}
    ).filter(link_counts > 0)
