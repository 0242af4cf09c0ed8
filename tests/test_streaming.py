"""Test that streaming results match batch results regardless of batching, order or restarts."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.plans import sql
from tallyhouse.streaming import jobs
from tallyhouse.streaming.feed import ParquetStreamSource
from tallyhouse.streaming.sinks import StreamTable
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    get_load_time,
    create_raw_arrow_table,
    collect_sorted_rows,
    write_tables,
)

JOBS = {
    "stream_file_ingest": jobs.ItemFileIngest,
    "stream_orders_upsert": jobs.OrderUpsert,
    "stream_dedup_payments": jobs.PaymentDeduplication,
    "stream_order_checks_daily": jobs.DailyOrderChecks,
    "stream_orphan_items": jobs.OrphanItemDetection,
    "stream_reconciliation": jobs.OrderReconciliation,
}


def write_feed_file(feed_dir: Path, table_name: str, part: int, table) -> None:
    """Write a Parquet part file, with an mtime 30 days earlier than the previous part's."""
    path = feed_dir / table_name / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    os.utime(path, (get_load_time(-30 * part).timestamp(),) * 2)


def write_feed_batch(source_dir: str, feed_dir: Path, part: int) -> None:
    """Write one of three seeded random splits of each non-empty table to the feed."""
    for path in Path(source_dir).iterdir():
        if not (table := pq.read_table(path)):
            continue
        shuffled_indices = Random(0).sample(range(table.num_rows), table.num_rows)
        write_feed_file(
            feed_dir, path.name, part, table.take(shuffled_indices[part::3])
        )


def delete_last_commit(job: jobs.StreamJob) -> None:
    """Delete the last checkpoint commit to simulate a crash just after writing a batch's output."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_replay(
    spark, warehouse, dirty_dir, tmp_path, name
):
    source = ParquetStreamSource(spark, str(tmp_path / "feed"), files_per_batch=1)
    for part in (0, 1):
        write_feed_batch(dirty_dir, tmp_path / "feed", part)
    job = JOBS[name](warehouse)
    job.catch_up(source)
    delete_last_commit(job)
    write_feed_batch(dirty_dir, tmp_path / "feed", 2)

    expected = (
        create_duckdb_connection(dirty_dir).sql(sql.render_sql(name)).to_arrow_table()
    )
    assert_same_rows(JOBS[name](warehouse).catch_up(source), expected)


def test_running_stream_retracts_finding_when_order_arrives_within_grace_period(
    warehouse, tmp_path
):
    def create_orders(**load_day_by_order: float):
        rows = [
            {"order_id": order_id, "_loaded_at": get_load_time(day)}
            for order_id, day in load_day_by_order.items()
        ]
        return create_raw_arrow_table("orders", rows)

    items = create_raw_arrow_table(
        "order_items",
        [{"order_id": order_id} for order_id in ("a", "a", "b", "c", " ")],
    )
    write_feed_file(tmp_path, "raw_order_items.parquet", 0, items)
    write_feed_file(tmp_path, "raw_orders.parquet", 0, create_orders(c=-400))
    job = jobs.OrphanItemDetection(warehouse)
    query = job.start(
        ParquetStreamSource(warehouse.spark, str(tmp_path), interval="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [
            ("a", 2, get_load_time(0), None),
            ("b", 1, get_load_time(0), None),
        ]
        pq.write_table(create_orders(a=30, b=30.001), tmp_path / "arriving")
        (tmp_path / "arriving").rename(
            tmp_path / "raw_orders.parquet" / "part-1.parquet"
        )
        for _ in range(2):
            query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [
            ("b", 1, get_load_time(0), get_load_time(30.001))
        ]
    finally:
        query.stop()


def test_micro_batch_writes_findings_only_for_affected_orders(
    spark, warehouse, tmp_path
):
    job = jobs.OrphanItemDetection(warehouse)
    source = ParquetStreamSource(spark, str(tmp_path))
    write_feed_file(
        tmp_path, "raw_orders.parquet", 0, create_raw_arrow_table("orders", [])
    )
    for part, order_ids in enumerate([range(50), [7]]):
        items = create_raw_arrow_table(
            "order_items", [{"order_id": str(order_id)} for order_id in order_ids]
        )
        write_feed_file(tmp_path, "raw_order_items.parquet", part, items)
        findings = dict(
            collect_sorted_rows(job.catch_up(source), "order_id", "overdue_rows")
        )
    assert findings == {str(order_id): 1 for order_id in range(50)} | {"7": 2}

    (new_dir,) = job.store.current().folders - job.store.version(1).folders
    written_files = Path(job.store.root, new_dir).rglob("*.parquet")
    assert {
        row
        for file in written_files
        for row in collect_sorted_rows(pq.read_table(file), "order_id")
    } == {("7",)}


def test_invalid_rows_and_files_are_quarantined_with_reason(spark, warehouse, tmp_path):
    # The invalid timestamp and the malformed file are synthetic.
    feed_dir = write_tables(
        tmp_path / "feed",
        orders=[
            {"order_id": "a", "order_status": "good"},
            {
                "order_id": "a",
                "order_approved_at": "soon",
                "_loaded_at": get_load_time(1),
            },
            {"order_id": " "},
        ],
        landed_files=[
            {"file_path": "f", "source_name": "order_items", "file_text": "a\n1\n1,2"}
        ],
    )
    upsert_job = jobs.OrderUpsert(warehouse)
    ingest_job = jobs.ItemFileIngest(warehouse)

    assert collect_sorted_rows(
        upsert_job.catch_up(ParquetStreamSource(spark, feed_dir)), "order_status"
    ) == [("good",)]
    assert collect_sorted_rows(
        upsert_job.rejected_rows(), "order_approved_at", "_reject_reason"
    ) == [
        (None, "order_id is missing"),
        ("soon", "order_approved_at is not TIMESTAMP"),
    ]
    assert ingest_job.catch_up(ParquetStreamSource(spark, feed_dir)).isEmpty()
    assert collect_sorted_rows(ingest_job.quarantined_files()) == [
        ("f", "a record has more fields than the header")
    ]


def test_compaction_keeps_latest_row_per_key(spark, warehouse):
    table = StreamTable("t", ("key",), max_folders=2)
    store = warehouse.store("t")
    large_batch = [(str(key), 0) for key in range(3000)]
    batches = [
        large_batch,
        *([("1", n), (None, n), (f"new{n}", n)] for n in range(1, 5)),
    ]
    for rows in batches:
        with store.publishing(append=True) as draft:
            table.write(
                draft,
                create_literal_df(spark, rows, "key STRING, value INT").coalesce(1),
            )
        if rows is large_batch:
            (first_dir,) = draft.paths("t")

    expected = {key: value for rows in batches for key, value in rows}
    stored_rows = collect_sorted_rows(table.read(store.current()))
    assert dict(stored_rows) == expected and len(stored_rows) == len(expected)
    assert len(draft.paths("t")) == 2 and draft.paths("t")[0] == first_dir


def test_starting_stream_preserves_session_config(spark, warehouse, empty_dir):
    original_conf = spark.conf.getAll
    jobs.DailyOrderChecks(warehouse).catch_up(ParquetStreamSource(spark, empty_dir))
    assert spark.conf.getAll == original_conf
