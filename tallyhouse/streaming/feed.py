"""Read tables as streams and start streaming queries checkpointed in their output folder."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.marketplace.schema import get_raw_schema
from tallyhouse.session import is_local
from tallyhouse.sources.filesystem import escape_glob
from tallyhouse.sources.warehouse import RAW_PREFIX, TABLE_SUFFIX

# By default Spark ignores a new file whose modification time is a week behind the newest.
_MAX_FILE_AGE = "36500d"

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
# State grows with the number of keys, so keep it on disk in RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source that reads new Parquet files from a folder of tables.

    Each micro-batch reads up to `bytes_per_batch` of a table's new files, or `files_per_batch` if
    set, so little work is lost if the query stops during a large backlog. With an `interval`, such
    as `"1 minute"`, the query keeps polling; otherwise it stops after processing available data.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 2**30
    interval: str | None = None

    def table(self, name: str, schema: str) -> DataFrame:
        """Read a table as a stream with an explicit schema."""
        reader = self.spark.readStream.schema(schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        # A file stream path must be a glob to match either a single file or a folder.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{name}{TABLE_SUFFIX}}}")

    def raw(self, source: str) -> DataFrame:
        """Read a marketplace source's raw table as a stream."""
        return self.table(RAW_PREFIX + source, get_raw_schema(source))

    def start(
        self,
        writer: DataStreamWriter,
        output_folder: str,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query, or resume it from the checkpoint in its output folder.

        The state partition count defaults to the session's shuffle partition count. In local mode,
        if that setting is unset, one partition per core is used instead of Spark's default of 200.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_SETTINGS.items()
        }
        if state_partitions:
            settings[_SHUFFLE_PARTITIONS_CONF] = str(state_partitions)
        elif is_local(self.spark):
            cores = str(self.spark.sparkContext.defaultParallelism)
            settings[_SHUFFLE_PARTITIONS_CONF] = self.spark.conf.get(
                _SHUFFLE_PARTITIONS_CONF, cores
            )
        with _override_session_settings(self.spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{output_folder}/checkpoint"
            )


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, which a streaming query copies at startup."""
    with _STREAM_START_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
