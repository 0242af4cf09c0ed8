"""Pack documents into training sequences using best-fit bin packing with conflicts.

Two documents conflict if they have the same source or the same duplicate cluster. Open bins are
sorted by remaining capacity, and each tracks its sources and clusters in two bitmaps. For each
piece, the scan starts at the first bin with enough capacity and stops at the first one with no
conflict in either bitmap, which is the tightest compatible bin. If there is none, a bin is opened.

Pieces are hash-partitioned into shards of a few thousand, which are packed independently. Each
shard has the same distribution as the corpus, so a dominant source or cluster causes no task skew.
Bins that can still fit a piece are then reshuffled into new shards and repacked, until they all fit
in one shard or a pass saves less than one bin per shard. A pass never increases the bin count.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.llm.columns import map_groups, named
from tallyhouse.sources.scratch import materialize

SHARD_PIECES = 4_096

_PIECE_COLUMNS = ("key", "source", "cluster", "piece", "start", "length", "draw")
_PLACEMENT_SCHEMA = "bin_id long, offset long, room long"


def pack_sequences(
    docs: DataFrame,
    capacity: int,
    key: str = "doc_id",
    size: str = "n_tokens",
    source: str = "source",
    cluster: str = "cluster_id",
    *,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign every token of every document to a bin of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full-size pieces and a remainder. Each
    output row has its document's key, source and cluster, the `piece` index, its `start` in the
    document, its `length`, its `bin_id`, and its `offset` in that bin.

    A null source or cluster never conflicts. A document with a null or non-positive size gets one
    row of length 0 with no bin. Duplicate rows are packed once per occurrence. Ties between bins
    go to the one opened first, and the result does not depend on input partitioning.
    """
    if capacity < 1:
        raise ValueError("A bin must hold at least one token")
    doc_counts = materialize(
        docs.groupBy(
            named(key).alias("key"),
            named(source).alias("source"),
            named(cluster).alias("cluster"),
            F.greatest(named(size).cast("long"), F.lit(0)).alias("size"),
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("pieces", F.expr(f"int(greatest(size - 1, 0) DIV {capacity}) + 1"))
    )
    num_shards = (
        doc_counts.selectExpr("sum(copies * pieces)").first()[0] or 0
    ) // shard_pieces + 1
    pieces = (
        _explode_copies(doc_counts, shard_pieces)
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
        .withColumn("start", F.col("piece").cast("long") * capacity)
        .withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(capacity)))
        .withColumn(
            "draw", F.xxhash64("key", "source", "cluster", "size", "copy", "piece")
        )
        .select(*_PIECE_COLUMNS, F.pmod("draw", F.lit(num_shards)).alias("shard"))
    )
    schema = f"{pieces.select(*_PIECE_COLUMNS).schema.toNullable().toDDL()}, {_PLACEMENT_SCHEMA}"
    packed = map_groups(pieces.groupBy("shard"), partial(_pack_shard, capacity), schema)
    packed = _repack_across_shards(packed, capacity, num_shards, shard_pieces).drop(
        "draw", "room"
    )
    return packed.toDF(key, source, cluster, *packed.columns[3:])


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin ID and offset for each (length, source bit, cluster bit), in input order."""
    open_bins: list[tuple[int, int, int, int]] = []
    num_bins = 0
    for length, source_bit, cluster_bit in pieces:
        for position in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[position]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[position]
                break
        else:
            remaining = capacity
            bin_id = num_bins
            source_mask = 0
            cluster_mask = 0
            num_bins += 1
        if remaining > length:
            insort(
                open_bins,
                (
                    remaining - length,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        yield bin_id, capacity - remaining


def _explode_copies(doc_counts: DataFrame, batch_size: int) -> DataFrame:
    """Explode each row into numbered copies, in batches to avoid skew from heavy duplication."""
    batches = doc_counts.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {batch_size})) AS first"
    )
    return batches.hint("rebalance").selectExpr(
        "*",
        f"explode(sequence(first, least(first + {batch_size}, copies) - 1)) AS copy",
    )


def _repack_across_shards(
    packed: DataFrame, capacity: int, num_shards: int, shard_pieces: int
) -> DataFrame:
    """Repack partially filled bins across shards. Each pass uses a new range of shard IDs."""
    schema = packed.schema.toDDL()
    finalized = []
    first_shard = 0
    prev_num_bins = np.inf
    while num_shards > 1:
        packed = materialize(packed)
        num_bins, min_length = packed.selectExpr(
            "count_if(offset = 0)", "min(nullif(length, 0))"
        ).first()
        if not num_bins or prev_num_bins - num_bins < num_shards:
            break
        finalized.append(packed.filter(F.col("room") < min_length))
        underfilled = packed.filter(F.col("room") >= min_length)
        prev_num_bins, num_pieces = underfilled.selectExpr(
            "count_if(offset = 0)", "count(*)"
        ).first()
        first_shard = first_shard + num_shards
        num_shards = num_pieces // shard_pieces + 1
        shard = F.expr(
            f"{first_shard} + pmod(xxhash64(bin_id, {first_shard}), {num_shards})"
        )
        resharded = underfilled.withColumn("shard", shard).groupBy("shard")
        packed = map_groups(resharded, partial(_repack_shard, capacity), schema)
    return union_all([*finalized, packed])


def _repack_shard(capacity: int, pieces: pa.Table) -> pa.Table:
    """Repack the pieces of whole bins, keeping the existing packing if it uses fewer bins."""
    packings = _pack_shard(capacity, pieces), pieces.drop_columns("shard")
    return min(packings, key=lambda packed: len(packed["bin_id"].unique()))


def _pack_shard(capacity: int, pieces: pa.Table) -> pa.Table:
    """Pack the most frequent source first, as its pieces need separate bins; then longest first."""
    pieces = pieces.sort_by("draw")
    source_codes, cluster_codes = (
        pieces[name]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
        for name in ("source", "cluster")
    )
    lengths = pieces["length"].to_numpy()
    order = np.lexsort(
        (
            -lengths,
            source_codes
            != np.bincount(source_codes[source_codes >= 0], minlength=1).argmax(),
        )
    )
    order = order[lengths[order] > 0]

    def to_bitmasks(codes: np.ndarray) -> list[int]:
        return [1 << code if code >= 0 else 0 for code in codes[order].tolist()]

    placements = np.zeros((len(pieces), 2), np.int64)
    assignments = pack_best_fit(
        zip(
            lengths[order].tolist(),
            to_bitmasks(source_codes),
            to_bitmasks(cluster_codes),
        ),
        capacity,
    )
    placements[order] = np.reshape(list(assignments), (-1, 2))
    bin_ids = pieces["shard"].to_numpy() << 32 | placements[:, 0]
    remaining = (
        capacity
        - np.bincount(placements[:, 0], lengths).astype(np.int64)[placements[:, 0]]
    )
    return (
        pieces.select(_PIECE_COLUMNS)
        .append_column("bin_id", pa.array(bin_ids, mask=lengths == 0))
        .append_column("offset", pa.array(placements[:, 1], mask=lengths == 0))
        .append_column("room", pa.array(remaining * (lengths > 0)))
    )
