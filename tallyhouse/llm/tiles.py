"""Split pairwise comparisons within cells of any size into tiles that each fit in one task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

TILE_KEYS = ("cell", "low", "high")


def assign_to_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate the members of each `cell` into tiles so each required pair is compared once.

    Each member has a unique `node`. Rows flagged by the optional `visitor` column are compared
    with the cell's unflagged rows (residents) but not with each other. Members are hashed into a
    `block` of about `block_rows` rows, and a tile holds blocks `low` and `high` of one cell, so an
    oversized cell is split into many tiles. Block counts are materialized only for oversized
    cells, which are usually few enough to broadcast.
    """
    has_visitors = "visitor" in members.columns
    if not has_visitors:
        members = members.withColumn("visitor", F.lit(False))
    oversized_cells = materialize(
        members.groupBy("cell")
        .agg(
            F.expr(
                f"int(ceil(count_if(NOT visitor) / {block_rows})) AS resident_blocks"
            ),
            F.expr(f"int(ceil(count_if(visitor) / {block_rows})) AS visitor_blocks"),
        )
        .filter("greatest(resident_blocks, visitor_blocks) > 1")
    )
    with_block_counts = join_dimension(members, oversized_cells, "cell").fillna(
        {"resident_blocks": 1, "visitor_blocks": int(has_visitors)}
    )
    replicated = with_block_counts.filter("resident_blocks > 0").selectExpr(
        "* EXCEPT (visitor, resident_blocks, visitor_blocks)",
        "int(IF(visitor, resident_blocks + pmod(xxhash64(node), visitor_blocks),"
        " pmod(xxhash64(node), resident_blocks))) AS block",
        "explode(sequence(0, resident_blocks + IF(visitor, 0, visitor_blocks) - 1)) AS partner",
    )
    return replicated.selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )


def union_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest that maps each index to the smallest in its component.

    A tile emits this forest instead of its pairs, which limits output to one edge per member.
    """
    while (disconnected := root[src] != root[dst]).any():
        src = root[src[disconnected]]
        dst = root[dst[disconnected]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root
