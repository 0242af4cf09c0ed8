"""Test file ingestion and order quarantine. All files, including malformed ones, are synthetic."""

from tallyhouse.jobs import deliveries
from tallyhouse.jobs.quarantine import (
    REASONS,
    read_trusted_and_quarantined,
    quarantine_orders,
)
from tallyhouse.marketplace.schema import COLUMNS, DELIVERY_SOURCES, ORDER_CHILD_TABLES
from tallyhouse.plans.deliveries import (
    DELIVERED_REVIEWS,
    csv_file_validation,
    csv_text_scan,
)
from tallyhouse.sources.warehouse import read_raw
from tests.support import (
    assert_same_rows,
    create_landed_files_table,
    get_load_time,
    create_raw_arrow_table,
    collect_sorted_rows,
    write_tables,
)

ORDERS_HEADER = ",".join(COLUMNS["orders"])


def file(path: str, source: str | None, text: str, **extra_fields):
    return {"file_path": path, "source_name": source, "file_text": text, **extra_fields}


def drop(drop_id: int, **text_by_source: str | None):
    """Build a file drop with one file per source, omitting sources whose text is None."""
    text_by_source = (
        dict.fromkeys(DELIVERY_SOURCES, "order_id,Note\na,n\n") | text_by_source
    )
    return [
        file(f"{drop_id}/{source}.csv", source, text, drop_id=drop_id)
        for source, text in text_by_source.items()
        if text is not None
    ]


def test_validation_classifies_valid_empty_and_malformed_files(spark, tmp_path):
    valid = {
        "a,b": (2, 0),
        '\ufeff"a",b\r\n\r\n"x\ny",""""\n,': (2, 2),
        'a\n""\n \nx\ry': (1, 3),
        'a,b\n1,"' + '""\n,' * 200_000 + '"': (2, 1),
        "a\n" + '"x"\n' * 200_000: (1, 200_000),
    }
    empty = ["", "\ufeff", "\r\n\n"]
    malformed = [
        "a,a",
        'a,""',
        "a,b\n1",
        "a\n1,2",
        'a\n"1',
        'a\n1"2"',
        'a\n"1" ',
        'a\n "1"',
        '"',
    ]
    texts = [*valid, *empty, *malformed]
    files = [file(f"{index:02d}", "orders", text) for index, text in enumerate(texts)]
    results = collect_sorted_rows(
        csv_file_validation(spark, write_tables(tmp_path, landed_files=files))
    )

    assert [result[2:5] for result in results] == [
        *(("ok", *shape) for shape in valid.values()),
        *[("empty", None, None)] * len(empty),
        *[("malformed", None, None)] * len(malformed),
    ]
    assert all(bool(result[5]) == (result[2] == "malformed") for result in results)


def test_scan_preserves_text_and_reports_malformed_files(spark, warehouse, tmp_path):
    text = 'review_comment_message,other,review_id\n"a ""b""\r\n\\",x,007\nNULL,,""\n'
    files = [
        file("good", "order_reviews", text),
        file("bad", "order_reviews", "a\n1,2"),
    ]
    input_dir = write_tables(tmp_path / "in", landed_files=files)
    reviews_df = csv_text_scan(spark, input_dir, warehouse.root)

    assert collect_sorted_rows(
        reviews_df, "review_id", "order_id", "review_comment_message"
    ) == [
        (None, None, "NULL"),
        ("007", None, 'a "b"\r\n\\'),
    ]
    assert reviews_df.select("_loaded_at").dropna().distinct().count() == 1
    skipped_df = (
        warehouse.store(DELIVERED_REVIEWS).current().read(deliveries.SKIPPED_FILES)
    )
    assert collect_sorted_rows(skipped_df) == [
        ("bad", "a record has more fields than the header")
    ]


def test_load_drops_is_atomic_and_idempotent(spark, warehouse):
    def load_files(*files):
        return collect_sorted_rows(
            deliveries.load_drops(
                warehouse, spark.createDataFrame(create_landed_files_table(files))
            )
        )

    rejected_drop = drop(3, order_reviews='a\n"open')
    assert load_files(
        *drop(1), *drop(2, orders=None, order_items=None), *rejected_drop
    ) == [
        (1, "loaded", None, 0, 4),
        (2, "incomplete", "order_items,orders", 0, 0),
        (3, "rejected", None, 1, 0),
    ]
    for _ in range(2):
        assert load_files(*drop(1), *drop(2), *rejected_drop) == [
            (1, "loaded", None, 0, 4),
            (2, "loaded", None, 0, 4),
            (3, "rejected", None, 1, 0),
        ]
    orders_df = warehouse.store(deliveries.DELIVERIES).current().read("orders")
    assert collect_sorted_rows(
        orders_df, "_source_file", "order_id", "order_status", "_other_columns"
    ) == [
        ("1/orders.csv", "a", None, [("Note", "n")]),
        ("2/orders.csv", "a", None, [("Note", "n")]),
    ]


def test_merge_upserts_latest_records_and_reports_skipped_input(spark, warehouse):
    def make_orders_file(path: str, day: int, *records: str):
        text = "\n".join([ORDERS_HEADER, *(f"{record},,,,," for record in records)])
        return file(path, "orders", text, delivered_at=get_load_time(day))

    existing_rows = [
        {"order_id": key, "customer_id": "c", "order_status": "created"}
        for key in "abc"
    ]
    files_df = spark.createDataFrame(
        create_landed_files_table(
            [
                make_orders_file("z-early", 0, "a,c,lost", "b,c,created"),
                make_orders_file(
                    "a-late", 1, "a,,shipped", "d,,", "d,,new", " ,c,blank"
                ),
                file("narrow", "orders", "order_id\nc", delivered_at=get_load_time(2)),
                file("empty", "orders", ""),
            ]
        )
    )
    orders_df = spark.createDataFrame(create_raw_arrow_table("orders", existing_rows))
    result = deliveries.merge_order_files(warehouse, orders_df, files_df)

    merged_df = result.read(deliveries.MERGED_ORDERS)
    assert collect_sorted_rows(
        merged_df, "order_id", "customer_id", "order_status", "action"
    ) == [
        ("a", None, "shipped", "updated"),
        ("b", "c", "created", "unchanged"),
        ("c", "c", "created", "kept"),
        ("d", None, "new", "inserted"),
    ]
    skipped_df = result.read(deliveries.SKIPPED_FILES)
    assert collect_sorted_rows(skipped_df, "_source_file") == [("empty",), ("narrow",)]
    assert collect_sorted_rows(
        result.read(deliveries.RECORDS_WITHOUT_ID), "order_status"
    ) == [("blank",)]
    rerun_df = deliveries.merge_order_files(warehouse, merged_df, files_df).read(
        deliveries.MERGED_ORDERS
    )
    assert_same_rows(rerun_df.drop("action"), merged_df.drop("action"))


def test_child_rows_inherit_order_quarantine_status(spark, warehouse, data_dir):
    tables = read_raw(spark, data_dir)
    result = quarantine_orders(warehouse, tables)
    reasons = dict(
        collect_sorted_rows(
            read_trusted_and_quarantined(result, "orders"), "order_id", REASONS
        )
    )
    assert None in reasons.values() and "negative_value" in reasons.values()

    for table_name in ORDER_CHILD_TABLES:
        child_df = read_trusted_and_quarantined(result, table_name)
        assert_same_rows(child_df.drop(REASONS), tables[table_name])
        for order_id, reason in collect_sorted_rows(child_df, "order_id", REASONS):
            assert reason == reasons.get(order_id, "no_current_order")
