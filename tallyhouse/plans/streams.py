"""Run each streaming job until all available input is processed, and return its stored output.

When rerun with the same `warehouse_dir`, a job resumes and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import jobs
from tallyhouse.streaming.feed import ParquetStreamSource


def stream_file_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each readable delivered item file exactly once and return the loaded records."""
    return jobs.ItemFileIngest(Warehouse.at(spark, warehouse_dir)).catch_up(
        ParquetStreamSource(spark, data_dir)
    )


def stream_orders_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert incoming orders and return the latest typed record for each order."""
    return jobs.OrderUpsert(Warehouse.at(spark, warehouse_dir)).catch_up(
        ParquetStreamSource(spark, data_dir)
    )


def stream_dedup_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered payments to avoid double counting."""
    job = jobs.PaymentDeduplication(Warehouse.at(spark, warehouse_dir))
    return job.catch_up(ParquetStreamSource(spark, data_dir))


def stream_order_checks_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate order data quality counts by purchase date, including late-arriving rows."""
    return jobs.DailyOrderChecks(Warehouse.at(spark, warehouse_dir)).catch_up(
        ParquetStreamSource(spark, data_dir)
    )


def stream_orphan_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect orders that are still missing or arrived over 30 days after some of their items."""
    return jobs.OrphanItemDetection(Warehouse.at(spark, warehouse_dir)).catch_up(
        ParquetStreamSource(spark, data_dir)
    )


def stream_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile items against payments and return each order's running balance."""
    return jobs.OrderReconciliation(Warehouse.at(spark, warehouse_dir)).catch_up(
        ParquetStreamSource(spark, data_dir)
    )
