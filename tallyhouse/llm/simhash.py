"""Near-duplicate text detection using SimHash and pivot-based Hamming distance search.

By the triangle inequality, if two fingerprints are within d bits of each other, their distances to
any reference fingerprint (pivot) differ by at most d. The distances to all pivots are computed once
per distinct fingerprint. Pairs whose distances differ by more than d for any pivot are pruned, and
the exact Hamming distance is computed only for the remaining candidates.

The pivots also determine how fingerprints are partitioned across tasks. If the bits are split into
more than d bands, two matching fingerprints differ in at most d bands, so their pivot distances
over the other bands are equal. A cell holds the fingerprints with equal pivot distances over one
combination of bands.
"""

import math
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.columns import (
    get_unused_column_name,
    map_groups,
    map_to_longs,
    named,
    sanitize_text,
)
from tallyhouse.llm.sieves import deduplicate_selected_keys
from tallyhouse.llm.tiles import TILE_KEYS, assign_to_tiles, union_components
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_ROWS = 1_024

_BITS = 64
_SEED = 42
_PIVOTS = tuple(xxh64_intdigest(b"pivot", seed) for seed in range(32))
_CELL_ROWS = 256
_GROUP_ROWS = 16_384
# Approximate number of times each additional pivot distance halves the cell size.
_BITS_PER_COORDINATE = 1.8


def simhash(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles. A text shorter than a shingle is treated as one shingle.
    The fingerprint is zero if the text is null or has no words.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(doc, shingle_words) for doc in encoded], pa.int64()
        )

    return map_to_longs(sanitize_text(text), compute_fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's key, `fingerprint` and `component_id` (the minimum key in its component).

    Duplicate rows and keys are preserved. Texts that are null or have no words form one group. Null
    keys are ignored in the minimum, so `component_id` is null only if all of a group's keys are.
    """
    fingerprints = docs.select(
        named(key).alias("key"), simhash(text, shingle_words).alias("node")
    )
    groups = group_fingerprints(materialize(fingerprints), max_distance)
    return groups.toDF(key, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of near duplicates.

    The row with the smallest key is kept, with nulls sorted last. Ties are broken by a hash of the
    text; if both key and hash are equal, an arbitrary row is kept.
    """
    row_id = F.struct(
        named(key).isNull().alias("unnamed"),
        named(key).alias("key"),
        F.xxhash64(sanitize_text(text)).alias("content"),
    )
    id_col = get_unused_column_name(docs, "row")
    docs_with_id = docs.withColumn(id_col, row_id)
    groups = find_near_duplicate_groups(
        docs_with_id,
        id_col,
        text,
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    is_canonical = (F.col(id_col) == F.col("component_id")).alias("wanted")
    key_stats = materialize(
        groups.groupBy(id_col, is_canonical).agg(F.count("*").alias("copies"))
    )
    return deduplicate_selected_keys(docs_with_id, key_stats, id_col).drop(id_col)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `component_id` to a materialized table of `key` and `node` (the fingerprint).

    Fingerprints are deduplicated before the search, so exact duplicates add no comparisons.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"The distance must be from 0 to {_BITS // 2 - 1} bits")
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("key").alias("least")))
    roots = connected_components(
        _find_similarity_edges(nodes.select("node"), max_distance, block_rows)
    )
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_ids = with_roots.groupBy("root").agg(F.min("least").alias("component_id"))
    components = join_dimension(with_roots, component_ids, "root").select(
        "node", "component_id"
    )
    return join_dimension(fingerprints, components, "node").select(
        "key", "node", "component_id"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _hamming_distance_sql(pivot: int, mask: int = 2**_BITS - 1) -> str:
    pivot, mask = np.array([pivot, mask], np.uint64).view(np.int64)
    return f"tinyint(bit_count((node ^ {pivot}L) & {mask}L))"


def _build_band_masks(cell_bits: float, max_distance: int) -> list[int]:
    """Build band masks wide enough for `cell_bits`.

    For any `max_distance` differing bits, at least one mask excludes all of them.
    """
    bands_per_mask = next(
        (n for n in (1, 2, 3) if _BITS * n / (n + max_distance) > cell_bits + 2), 4
    )
    num_bands = bands_per_mask + max_distance
    bands = [
        sum(1 << bit for bit in range(band, _BITS, num_bands))
        for band in range(num_bands)
    ]
    return [sum(subset) for subset in combinations(bands, bands_per_mask)]


def _find_similarity_edges(
    nodes: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `max_distance`.

    Larger inputs use wider masks and more pivots to keep the cell size stable.
    """
    num_nodes = nodes.count()
    cell_bits = math.log2(max(2, num_nodes / _CELL_ROWS))
    cell_pivots = _PIVOTS[: math.ceil(cell_bits / _BITS_PER_COORDINATE)]
    cells = [
        f"xxhash64({index}, {', '.join(_hamming_distance_sql(pivot, mask) for pivot in cell_pivots)})"
        for index, mask in enumerate(_build_band_masks(cell_bits, max_distance))
    ]
    pivot_distances = nodes.selectExpr(
        "node", f"array({', '.join(map(_hamming_distance_sql, _PIVOTS))}) AS distances"
    )
    members = pivot_distances.selectExpr(
        "*", f"explode(array({', '.join(cells)})) AS cell"
    )
    num_groups = num_nodes * len(cells) // _GROUP_ROWS + 1
    tile_groups = (
        assign_to_tiles(members, block_rows)
        .withColumn("tile", F.xxhash64(*TILE_KEYS))
        .selectExpr("node", "distances", "tile", f"pmod(tile, {num_groups}) AS bundle")
        .groupBy("bundle")
    )
    return map_groups(
        tile_groups, partial(_search_tiles, max_distance), "node long, root long"
    )


def _search_tiles(max_distance: int, members: pa.Table) -> pa.Table:
    """Scan each tile in order of distance to the last pivot, pruning pairs by the other pivots."""
    distances = (
        pc.list_flatten(members["distances"]).to_numpy().reshape(-1, len(_PIVOTS))
    )
    order = np.lexsort((distances[:, -1], members["tile"].to_numpy()))
    *filter_columns, sort_column = np.ascontiguousarray(distances[order].T)
    tile = members["tile"].to_numpy()[order]
    node = members["node"].to_numpy()[order]
    root = np.arange(len(node))
    active = np.arange(len(node))
    for step in count(1):
        active = active[active + step < len(node)]
        in_range = sort_column[active + step] - sort_column[active] <= max_distance
        active = candidates = active[in_range & (tile[active + step] == tile[active])]
        if not len(active):
            break
        for column in filter_columns:
            candidates = candidates[
                abs(column[candidates + step] - column[candidates]) <= max_distance
            ]
            if not len(candidates):
                break
        differing_bits = (node[candidates] ^ node[candidates + step]).view(np.uint64)
        matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
        root = union_components(root, matches, matches + step)
    is_non_root = node != node[root]
    return pa.table({"node": node[is_non_root], "root": node[root][is_non_root]})
