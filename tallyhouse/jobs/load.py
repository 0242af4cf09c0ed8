"""Atomically load CSV sources into string-typed raw tables with lineage columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Self

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.functions.lineage import LOADED_AT
from tallyhouse.marketplace.schema import SOURCES
from tallyhouse.session import run_concurrently, summarize_error
from tallyhouse.sources.csv_files import (
    CsvSource,
    fingerprint,
    locate_source_files,
    read_files,
)
from tallyhouse.sources.snapshots import Snapshot
from tallyhouse.sources.warehouse import Warehouse


class LoadError(RuntimeError):
    """Raised when a source fails to load. No tables are replaced."""


@dataclass(frozen=True)
class Load:
    """A published snapshot of the raw tables, with its load ID and row counts."""

    snapshot: Snapshot
    load_id: str
    row_counts: dict[str, int]

    @classmethod
    def of(cls, snapshot: Snapshot) -> Self:
        """Create a `Load` from a snapshot of the raw tables."""
        return cls(
            snapshot, snapshot.properties["load_id"], snapshot.properties["row_counts"]
        )


def load_sources(
    warehouse: Warehouse,
    source_folder: str,
    sources: Sequence[CsvSource] = SOURCES,
    *,
    skip_unchanged: bool = False,
) -> Load:
    """Replace all raw tables with the contents of their source files.

    Every row gets its file path relative to `source_folder` and a load timestamp shared by all
    tables. Every matching file is either loaded or reported in an error. Missing or ambiguous
    sources and empty or hidden files are rejected before anything is written; any other invalid
    file raises `LoadError`. On failure, readers still see the previous load. With
    `skip_unchanged`, return the current load if the source file fingerprint has not changed.
    """
    spark = warehouse.spark
    files_by_table = locate_source_files(spark, source_folder, sources)
    source_fingerprint = fingerprint(
        spark, source_folder, chain.from_iterable(files_by_table.values())
    )
    previous_snapshot = warehouse.raw.latest() if skip_unchanged else None
    if (
        previous_snapshot
        and previous_snapshot.properties.get("files") == source_fingerprint
    ):
        return Load.of(previous_snapshot)

    loaded_at = F.lit(datetime.now(UTC))
    with warehouse.raw.publishing() as snapshot:

        def load_table(source: CsvSource) -> tuple[str, int]:
            observation = Observation()
            try:
                source_df = read_files(
                    spark, source_folder, files_by_table[source.table], source.dialect
                )
                raw_df = source_df.withColumn(LOADED_AT, loaded_at)
                snapshot.write(
                    source.table,
                    raw_df.observe(observation, F.count("*").alias("rows")),
                )
            except Exception as error:
                raise LoadError(
                    f"Could not load {source.table}: {summarize_error(error)}"
                ) from error
            return source.table, observation.get["rows"]

        row_counts = dict(run_concurrently(spark, load_table, sources))
        snapshot.properties.update(
            load_id=snapshot.folder.name,
            files=source_fingerprint,
            row_counts=row_counts,
        )
    return Load.of(snapshot)
