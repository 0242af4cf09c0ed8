"""Streaming jobs for the marketplace tables.

Rows can arrive months late and must still be processed, so no job sets a watermark. Jobs aggregate
first to keep state small, which also reduces skew from hot keys before the shuffle.
"""

from abc import ABC, abstractmethod
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.functions.lineage import LOADED_AT, SOURCE_FILE
from tallyhouse.functions.parsing import TIMESTAMP
from tallyhouse.functions.text import is_populated, populated_sql
from tallyhouse.marketplace.balances import order_balances
from tallyhouse.marketplace.models import MODELS
from tallyhouse.marketplace.schema import COLUMNS, KEYS, ORDER_LIFECYCLE
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.records import get_latest_records, version_sql
from tallyhouse.operators.staging import RAW_ROW, REJECT_REASON
from tallyhouse.session import run_concurrently
from tallyhouse.sources import landed
from tallyhouse.sources.snapshots import PendingSnapshot, SnapshotStore
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feed import ParquetStreamSource
from tallyhouse.streaming.sinks import VERSION, StreamTable, publish_batches

GRACE_HOURS = 720


class StreamJob(ABC):
    """Base class for a streaming job that maintains tables in its own warehouse folder."""

    name: ClassVar[str]
    state_partitions: ClassVar[int | None] = None

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.folder = f"{warehouse.root}/streams/{self.name}"
        self.store = SnapshotStore(self.spark, f"{self.folder}/tables")

    @abstractmethod
    def writer(self, source: ParquetStreamSource) -> DataStreamWriter:
        """Build the writer that streams from the source to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def start(self, source: ParquetStreamSource) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return source.start(self.writer(source), self.folder, self.state_partitions)

    def catch_up(self, source: ParquetStreamSource) -> DataFrame:
        """Process all available data and return the result. The source must have no interval."""
        self.start(source).awaitTermination()
        return self.result()


class ItemFileIngest(StreamJob):
    """Ingest records from landed item files and quarantine unreadable files.

    Both outputs use Spark's built-in file sink, whose metadata log ensures exactly-once writes.
    """

    name = "item_files"
    _columns = list(COLUMNS["order_items"])

    def writer(self, source: ParquetStreamSource) -> DataStreamWriter:
        files_df = source.table(landed.LANDED_FILES, landed.LANDED_FILES_SCHEMA)
        parsed_df = landed.parse_files(
            landed.filter_by_sources(files_df, "order_items")
        )
        records_df = landed.explode_records(
            parsed_df,
            self._columns,
            "problem",
            "IF(problem IS NULL, 'loaded', 'quarantined') AS outcome",
            keep_unreadable=True,
        )
        sink = records_df.writeStream.format("parquet").partitionBy("outcome")
        return sink.option("path", f"{self.folder}/rows")

    def result(self) -> DataFrame:
        return self._with_outcome("loaded", [*self._columns, SOURCE_FILE])

    def quarantined_files(self) -> DataFrame:
        """Return the `_source_file` and `problem` of each quarantined item file."""
        return self._with_outcome("quarantined", [SOURCE_FILE, "problem"])

    def _with_outcome(self, outcome: str, columns: list[str]) -> DataFrame:
        schema = ", ".join(f"{name} STRING" for name in [*columns, "outcome"])
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/rows")
        return df.filter(F.col("outcome") == outcome).drop("outcome")


class PaymentDeduplication(StreamJob):
    """Deduplicate payment rows, regardless of how late a duplicate arrives.

    Streaming `dropDuplicates` would shuffle all duplicates of a row to the same task. Aggregation
    combines them before the shuffle; a row is new if it has appeared only in the current batch.
    """

    name = "distinct_payments"
    _payments = StreamTable("payments")

    def writer(self, source: ParquetStreamSource) -> DataStreamWriter:
        columns = list(COLUMNS["order_payments"])
        new_payments_df = (
            source.raw("order_payments")
            # In a streaming query this is the batch timestamp, which is stable across replays.
            .withColumn("batch", F.current_timestamp())
            .groupBy(columns)
            .agg((F.min("batch") == F.max("batch")).alias("is_new"))
            .filter("is_new")
            .select(columns)
        )
        return publish_batches(new_payments_df, self.store, self._payments.write)

    def result(self) -> DataFrame:
        return self._payments.read(self.store.current())


class OrderUpsert(StreamJob):
    """Upsert orders into a typed table, rejecting rows with a missing ID or invalid timestamps."""

    name = "current_orders"
    _orders = StreamTable("orders", KEYS["orders"])
    _rejects = StreamTable("rejects")
    _model = MODELS["stg_orders"]

    def writer(self, source: ParquetStreamSource) -> DataStreamWriter:
        return publish_batches(source.raw("orders"), self.store, self._write)

    def result(self) -> DataFrame:
        return self._orders.read(self.store.current())

    def rejected_rows(self) -> DataFrame:
        """Return the rejected raw rows, unchanged, with their `_reject_reason`."""
        return self._rejects.read(self.store.current())

    def _write(self, snapshot: PendingSnapshot, batch_df: DataFrame) -> None:
        validated_df = self._model.cast(batch_df).selectExpr(
            f"{RAW_ROW}.*",
            f"IF({populated_sql('order_id')}, {REJECT_REASON}, 'order_id is missing') AS {REJECT_REASON}",
        )
        key, *value_columns = COLUMNS["orders"]
        latest_df = get_latest_records(
            validated_df.filter(f"{REJECT_REASON} IS NULL"),
            [key],
            [*value_columns, LOADED_AT],
        )
        # Versions follow the raw row ordering, so a late, stale row cannot overwrite a newer one.
        typed_df = latest_df.selectExpr(
            *(f"{field.value_sql} AS {field.name}" for field in self._model.fields),
            LOADED_AT,
            f"{version_sql(latest_df, [key], value_columns)} AS {VERSION}",
        )
        outputs = {
            self._orders: typed_df,
            self._rejects: validated_df.filter(f"{REJECT_REASON} IS NOT NULL"),
        }
        run_concurrently(
            self.spark, lambda table: table.write(snapshot, outputs[table]), outputs
        )


class DailyOrderChecks(StreamJob):
    """Count order rows per purchase date, and those with missing keys or out-of-order timestamps."""

    name = "daily_order_checks"
    # State holds one row per day, regardless of order volume.
    state_partitions = 8
    _counts = StreamTable("counts", ("purchase_date",))
    _steps = ("early_approval_rows", "early_handoff_rows", "early_delivery_rows")

    def writer(self, source: ParquetStreamSource) -> DataStreamWriter:
        out_of_order_counts = [
            F.expr(f"count_if({later} < {earlier}) AS {name}")
            for name, (earlier, later) in zip(
                self._steps, pairwise(ORDER_LIFECYCLE), strict=True
            )
        ]
        counts_df = (
            source.raw("orders")
            .withColumns({name: TIMESTAMP.parse(name) for name in ORDER_LIFECYCLE})
            .groupBy(F.expr("DATE(order_purchase_timestamp) AS purchase_date"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(~is_populated("order_id", "customer_id")).alias(
                    "missing_key_rows"
                ),
                *out_of_order_counts,
            )
        )
        return publish_batches(counts_df, self.store, self._counts.write)

    def result(self) -> DataFrame:
        return self._counts.read(self.store.current())


class OrderReconciliation(StreamJob):
    """Reconcile item and payment totals per order. The status is `waiting` until both arrive."""

    name = "order_balances"
    _balances = StreamTable("balances", ("order_id",))

    def writer(self, source: ParquetStreamSource) -> DataStreamWriter:
        balances_df = order_balances(
            source.raw("order_items"), source.raw("order_payments")
        ).selectExpr(
            "order_id",
            "item_value",
            "payment_value",
            "IF(finding IN ('items_only', 'payments_only'), 'waiting', finding) AS status",
        )
        return publish_batches(balances_df, self.store, self._balances.write)

    def result(self) -> DataFrame:
        return self._balances.read(self.store.current())


class OrphanItemDetection(StreamJob):
    """Report items whose order is missing or was loaded more than `GRACE_HOURS` after them.

    A stream-stream join would require a watermark and drop late rows. Instead, state holds each
    order's earliest load time and its item count per load. That time can only decrease, so items
    within the grace period never become overdue, and each batch only rechecks the overdue items
    of its own orders.
    """

    name = "orphan_items"
    _overdue = StreamTable("overdue", ("order_id", "item_load"))
    _findings = StreamTable("findings", ("order_id",))

    def writer(self, source: ParquetStreamSource) -> DataStreamWriter:
        # The extra NULL row updates the order-level state, so the batch emits that state too.
        items_df = source.raw("order_items").selectExpr(
            "order_id", f"explode(array({LOADED_AT}, NULL)) AS item_load"
        )
        orders_df = source.raw("orders").selectExpr(
            "order_id", f"{LOADED_AT} AS order_load"
        )
        state_df = (
            items_df.unionByName(orders_df, allowMissingColumns=True)
            .filter(is_populated("order_id"))
            .groupBy("order_id", "item_load")
            .agg(
                F.count("item_load").alias("items"),
                F.min("order_load").alias("order_load"),
            )
        )
        return publish_batches(state_df, self.store, self._write)

    def result(self) -> DataFrame:
        return self._findings.read(self.store.current()).filter("overdue_rows > 0")

    def _write(self, snapshot: PendingSnapshot, batch_df: DataFrame) -> None:
        """Upsert results for the orders in the batch. A zero count acts as a tombstone."""
        updates_df = snapshot.replace("updates", batch_df)
        orders_df = updates_df.filter("item_load IS NULL").select(
            "order_id", "order_load"
        )
        items_df = updates_df.filter("item_load IS NOT NULL").selectExpr(
            "order_id", "item_load", "items", "false AS reported"
        )
        if self._overdue.name in snapshot.tables:
            reported_df = self._overdue.read(
                snapshot, among=orders_df.select("order_id")
            ).filter("items > 0")
            items_df = (
                items_df.unionByName(reported_df.withColumn("reported", F.lit(True)))
                .groupBy("order_id", "item_load")
                .agg(
                    F.max("items").alias("items"),
                    F.bool_or("reported").alias("reported"),
                )
            )
        delay_hours_sql = "(unix_micros(order_load) - unix_micros(item_load)) / 3600e6"
        changes_df = snapshot.replace(
            "changes",
            join_dimension(items_df, orders_df, "order_id")
            .withColumn(
                "items", F.expr(f"IF({delay_hours_sql} <= {GRACE_HOURS}, 0, items)")
            )
            .filter("items > 0 OR reported"),
        )
        findings_df = changes_df.groupBy("order_id").agg(
            F.sum("items").alias("overdue_rows"),
            F.expr("min(item_load) FILTER (WHERE items > 0) AS first_item_loaded_at"),
            F.min("order_load").alias("first_order_loaded_at"),
        )
        outputs = {
            self._overdue: changes_df.drop("order_load", "reported"),
            self._findings: findings_df,
        }
        run_concurrently(
            self.spark, lambda table: table.write(snapshot, outputs[table]), outputs
        )
