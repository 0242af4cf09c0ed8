"""Write streaming micro-batches to snapshot tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.filesystem import size_in_bytes
from tallyhouse.sources.snapshots import PendingSnapshot, Snapshot, SnapshotStore

VERSION = "_version"
MAX_FOLDERS = 16


def publish_batches(
    stream_df: DataFrame,
    store: SnapshotStore,
    write_batch: Callable[[PendingSnapshot, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that calls `write_batch` and publishes one snapshot per micro-batch.

    The snapshot records the batch ID to make writes idempotent: a batch replayed after a restart
    is not written again.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_snapshot = store.latest()
        if latest_snapshot and latest_snapshot.properties["batch_id"] > batch_id:
            raise RuntimeError(f"{store.root} is ahead of the checkpoint of its stream")
        if latest_snapshot and latest_snapshot.properties["batch_id"] == batch_id:
            # The batch must still be evaluated for the state store to advance.
            batch_df.write.save(format="noop", mode="append")
            return
        with store.publishing(append=True) as pending_snapshot:
            write_batch(pending_snapshot, batch_df)
            pending_snapshot.properties["batch_id"] = batch_id

    return stream_df.writeStream.outputMode("update").foreachBatch(publish_batch)


@dataclass(frozen=True)
class StreamTable:
    """A table that micro-batches append to, or upsert into if it has a `key`.

    Each batch writes only its own rows, so write cost does not grow with the table. Upserts are
    merged on read: the row with the highest `_version` per key is returned, which by default is
    the last one written. Newer folders are compacted once the count exceeds `max_folders`.
    """

    name: str
    key: tuple[str, ...] = ()
    max_folders: int = MAX_FOLDERS

    def write(self, snapshot: PendingSnapshot, df: DataFrame) -> None:
        """Write a micro-batch, which must contain at most one row per key."""
        if self.key and VERSION not in df.columns:
            df = df.selectExpr("*", f"{snapshot.version}L AS {VERSION}")
        snapshot.write(self.name, df)
        folders = snapshot.paths(self.name)
        if len(folders) > self.max_folders:
            sizes = [size_in_bytes(snapshot.spark, folder) for folder in folders]
            # Skip a folder until the newer ones total its size, so large ones are rarely rewritten.
            compactable_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            start_index = next(compactable_indices, len(sizes) - 2)
            compacted_df = self._latest(
                snapshot.read(self.name, skip_folders=start_index)
            )
            snapshot.replace(self.name, compacted_df, keep_folders=start_index)

    def read(self, snapshot: Snapshot, among: DataFrame | None = None) -> DataFrame:
        """Read the table as of a snapshot, optionally filtered to the distinct keys in `among`."""
        df = snapshot.read(self.name)
        if among is not None:
            df = join_dimension(df, among, among.columns, "left_semi")
        return (self._latest(df) if len(snapshot.paths(self.name)) > 1 else df).drop(
            VERSION
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        latest_record = F.expr(f"max_by(struct(*), {VERSION}) AS latest")
        return df.groupBy(*self.key).agg(latest_record).select("latest.*")
