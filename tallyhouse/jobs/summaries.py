"""Update profiles incrementally from new loads by storing small, mergeable summaries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import Tables, create_literal_df, get_spark_session
from tallyhouse.functions.lineage import loaded_before
from tallyhouse.operators.cells import ColumnRef
from tallyhouse.operators.monitoring import profile_months, profile_to_date
from tallyhouse.operators.sketches import distinct_to_date, sketch_months
from tallyhouse.sources.filesystem import escape_glob
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.warehouse import Warehouse, as_of

_SUMMARIES = "summaries"
_FILES = "files"


@dataclass(frozen=True)
class IncrementalProfile:
    """A profile of all batches added so far, maintained without rereading earlier batches.

    `summarise` aggregates a batch to a few rows, and `merge` combines the stored summaries into
    the profile. Batches are either passed to `add` with an id or discovered by `follow`. Each
    batch's identifier is published atomically with its summaries, so it is counted exactly once.
    """

    store: SnapshotStore
    summarise: Callable[[Tables], DataFrame]
    merge: Callable[[DataFrame], DataFrame]

    def add(self, batch_id: str, batch: Tables) -> None:
        """Add a batch, skipping it if `batch_id` has already been processed."""
        snapshot = self.store.latest()
        processed_ids = snapshot.properties.get("batches", []) if snapshot else []
        if batch_id not in processed_ids:
            with self.store.publishing(append=True) as draft:
                draft.write(_SUMMARIES, self.summarise(batch))
                draft.properties["batches"] = [*processed_ids, batch_id]

    def backfill(self, tables: Tables, until: datetime) -> None:
        """Initialise a new profile from rows loaded before `until`; `follow` adds the rest."""
        if self.store.latest() is None:
            with self.store.publishing() as draft:
                draft.write(_SUMMARIES, self.summarise(as_of(tables, until)))
                draft.write(_FILES, _list_file_metadata(tables))
                draft.properties["until"] = until.isoformat()

    def follow(self, tables: Tables) -> None:
        """Update the profile from stored tables, reading only unprocessed data.

        New data is detected by file rather than load time, so late-arriving rows are included. If a
        processed file was deleted or modified, e.g. by a reload, the profile is fully rebuilt.
        """
        files_df, snapshot = _list_file_metadata(tables), self.store.latest()
        processed_files_df = (
            snapshot.read(_FILES) if snapshot and _FILES in snapshot.tables else None
        )
        is_incremental = (
            processed_files_df is not None
            and processed_files_df.exceptAll(files_df).isEmpty()
        )
        if is_incremental:
            files_df = files_df.exceptAll(processed_files_df)
            new_paths = [file.file_path for file in files_df.collect()]
            is_unprocessed = F.col("_metadata.file_path").isin(new_paths)
            if until := snapshot.properties.get("until"):
                is_unprocessed |= ~loaded_before(datetime.fromisoformat(until))
            elif not new_paths:
                return
            tables = {
                name: table.filter(is_unprocessed) if table.inputFiles() else table
                for name, table in tables.items()
            }
        with self.store.publishing(append=is_incremental) as draft:
            draft.write(_SUMMARIES, self.summarise(tables))
            draft.write(_FILES, files_df)
            draft.properties["until"] = None

    def read(self) -> DataFrame:
        """Merge the stored summaries and return the profile."""
        return self.merge(self.store.current().read(_SUMMARIES))


def _list_file_metadata(tables: Tables) -> DataFrame:
    """Return the path, size and modification time of each input file, without reading its data."""
    spark = get_spark_session(tables)
    paths = [
        escape_glob(unquote(uri))
        for table in tables.values()
        for uri in table.inputFiles()
    ]
    if not paths:
        return create_literal_df(
            spark, [], "file_path STRING, size BIGINT, written BIGINT"
        )
    return spark.read.load(paths, format="binaryFile").selectExpr(
        "_metadata.file_path",
        "length AS size",
        "unix_millis(modificationTime) AS written",
    )


def monthly_column_profile(warehouse: Warehouse) -> IncrementalProfile:
    """Return the cumulative profile of every column as of the end of each load month."""
    return IncrementalProfile(
        warehouse.store("column_months"), profile_months, profile_to_date
    )


def monthly_distinct_counts(
    warehouse: Warehouse, columns: Sequence[ColumnRef]
) -> IncrementalProfile:
    """Return approximate distinct counts for `columns`, per load month and cumulatively."""
    build_sketches = partial(sketch_months, columns=columns)
    return IncrementalProfile(
        warehouse.store("distinct_months"), build_sketches, distinct_to_date
    )
