"""Ingest delivered files into the warehouse by appending whole drops or upserting corrections."""

from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.functions.csv_text import COMMA
from tallyhouse.functions.lineage import LINEAGE, LOADED_AT, SOURCE_FILE
from tallyhouse.functions.text import literal, populated_sql
from tallyhouse.marketplace.schema import COLUMNS, DELIVERY_SOURCES
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.landed import explode_records, filter_by_sources, parse_files
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshots import Snapshot
from tallyhouse.sources.warehouse import Warehouse

DELIVERIES = "deliveries"
LOADED_DROPS = "loaded_drops"
REJECTED_DROPS = "refused_drops"
DROP_ID = "_drop_id"
OTHER_COLUMNS = "_other_columns"
_MAX_LISTED_DROPS = 1_000

MERGED_ORDERS = "merged_orders"
SKIPPED_FILES = "skipped_files"
RECORDS_WITHOUT_ID = "records_without_id"
_CHANGES = "changes"


def load_drops(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append only the new drops that have a readable file for every delivery source.

    The four tables and the list of loaded drops are published atomically, so each drop is loaded in
    full exactly once. Unexpected columns are preserved in the `_other_columns` map. Returns one
    row per drop: `status` (`loaded`, `incomplete` or `rejected`), `missing_sources`, `bad_files`
    and the `loaded_rows` currently in the tables.
    """
    with warehouse.store(DELIVERIES).publishing(append=True) as draft:
        drops = files.select("drop_id").distinct()
        if LOADED_DROPS in draft.tables:
            drops = materialize(
                drops.join(draft.read(LOADED_DROPS), "drop_id", "left_anti")
            )
            files = files.filter(_build_drop_filter(drops))
        records = materialize(_parse_drops(files))
        # Revalidate rejected drops on every run, since their missing files may have arrived.
        draft.clear(REJECTED_DROPS)
        drop_statuses = materialize(_validate_drops(drops, files, records))
        draft.write_split(
            drop_statuses,
            F.expr(f"IF(status = 'loaded', '{LOADED_DROPS}', '{REJECTED_DROPS}')"),
            dict.fromkeys([LOADED_DROPS, REJECTED_DROPS], drop_statuses.columns),
        )
        valid_drops = drop_statuses.filter("status = 'loaded'").selectExpr(
            f"drop_id AS {DROP_ID}"
        )
        draft.write_split(
            join_dimension(records, valid_drops, DROP_ID, "left_semi"),
            F.col("source_name"),
            {
                name: [*COLUMNS[name], OTHER_COLUMNS, DROP_ID, *LINEAGE]
                for name in DELIVERY_SOURCES
            },
        )
    row_counts = (
        union_all(
            draft.read(name).selectExpr(f"{DROP_ID} AS drop_id")
            for name in DELIVERY_SOURCES
        )
        .groupBy("drop_id")
        .agg(F.count("*").alias("loaded_rows"))
    )
    drops = draft.read(LOADED_DROPS).unionByName(draft.read(REJECTED_DROPS))
    return drops.join(row_counts, "drop_id", "left").fillna({"loaded_rows": 0})


def _build_drop_filter(drops: DataFrame) -> Column:
    """Build a scan predicate: an exact IN list for few drops, otherwise a covering min/max range."""
    drop_ids = [row.drop_id for row in drops.take(_MAX_LISTED_DROPS + 1)]
    if len(drop_ids) <= _MAX_LISTED_DROPS:
        return F.col("drop_id").isin(drop_ids)
    return F.col("drop_id").between(
        *drops.selectExpr("min(drop_id)", "max(drop_id)").first()
    )


def _validate_drops(
    drops: DataFrame, files: DataFrame, records: DataFrame
) -> DataFrame:
    missing_source_exprs = [
        f"IF(count_if(source_name = {literal(name)}) = 0, {literal(name)}, NULL)"
        for name in DELIVERY_SOURCES
    ]
    status_expr = """CASE WHEN missing_sources <> '' THEN 'incomplete' WHEN bad_files > 0 THEN 'rejected'
        ELSE 'loaded' END"""
    errors = records.filter("problem IS NOT NULL").selectExpr(
        f"{DROP_ID} AS drop_id", "problem"
    )
    return (
        union_all([files.select("drop_id", "source_name"), errors], allow_missing=True)
        .groupBy("drop_id")
        .agg(
            F.expr(
                f"concat_ws(',', {', '.join(missing_source_exprs)}) AS missing_sources"
            ),
            F.count("problem").alias("bad_files"),
        )
        .join(drops, "drop_id")
        .selectExpr(
            "drop_id",
            f"{status_expr} AS status",
            "nullif(missing_sources, '') AS missing_sources",
            "bad_files",
        )
    )


def _parse_drops(files: DataFrame) -> DataFrame:
    """Parse the delivery sources' files into records, plus one `problem` row per invalid file."""
    expected_column_cases = " ".join(
        f"WHEN {literal(name)} THEN array({', '.join(map(literal, COLUMNS[name]))})"
        for name in DELIVERY_SOURCES
    )
    extra_columns = (
        f"array_except(header, CASE source_name {expected_column_cases} END)"
    )
    value_expr = COMMA.value_sql(
        "element_at(fields, INT(array_position(header, name)))"
    )
    records = explode_records(
        parse_files(filter_by_sources(files, *DELIVERY_SOURCES)).selectExpr(
            "*", f"{extra_columns} AS unknown"
        ),
        list(
            dict.fromkeys(
                chain.from_iterable(COLUMNS[name] for name in DELIVERY_SOURCES)
            )
        ),
        "source_name",
        f"drop_id AS {DROP_ID}",
        f"map_from_arrays(unknown, transform(unknown, name -> {value_expr})) AS {OTHER_COLUMNS}",
        "problem",
        keep_unreadable=True,
    )
    return records.withColumn(LOADED_AT, F.lit(datetime.now(UTC)))


def merge_order_files(
    warehouse: Warehouse, orders: DataFrame, files: DataFrame
) -> Snapshot:
    """Upsert records from delivered order files into `orders`, which has one row per order.

    The latest delivered record for an order replaces its entire row. The published snapshot
    contains `merged_orders` with an `action` per order, `skipped_files` (unreadable or missing a
    column) and `records_without_id`.
    """
    columns = list(COLUMNS["orders"])
    missing_columns = f"array_except(array({', '.join(map(literal, columns))}), header)"
    error_expr = f"IF(size({missing_columns}) > 0, 'the header lacks ' || concat_ws(', ', {missing_columns}), problem)"
    parsed = parse_files(filter_by_sources(files, "orders")).withColumn(
        "problem", F.expr(error_expr)
    )
    records = explode_records(
        parsed, columns, "delivered_at", "problem", keep_unreadable=True
    )
    target_table_expr = f"""CASE WHEN problem IS NOT NULL THEN '{SKIPPED_FILES}'
        WHEN {populated_sql("order_id")} THEN '{_CHANGES}' ELSE '{RECORDS_WITHOUT_ID}' END"""
    with warehouse.store(MERGED_ORDERS).publishing() as draft:
        columns_by_table = {
            _CHANGES: [*columns, SOURCE_FILE, "delivered_at"],
            RECORDS_WITHOUT_ID: [*columns, SOURCE_FILE],
            SKIPPED_FILES: [SOURCE_FILE, "problem"],
        }
        draft.write_split(records, F.expr(target_table_expr), columns_by_table)
        draft.write(MERGED_ORDERS, _upsert(orders, draft.read(_CHANGES), columns[1:]))
    return draft


def _upsert(
    orders: DataFrame, changes: DataFrame, value_columns: list[str]
) -> DataFrame:
    row_struct = f"struct({', '.join(value_columns)})"
    latest_changes = changes.groupBy("order_id").agg(
        F.expr(
            f"max(struct(delivered_at, {SOURCE_FILE}, {row_struct} AS sent)).sent AS new"
        )
    )
    action_expr = """CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted'
        WHEN old = new THEN 'unchanged' ELSE 'updated' END"""
    return (
        orders.selectExpr("order_id", f"{row_struct} AS old")
        .join(latest_changes, "order_id", "full")
        .selectExpr(
            "order_id", "coalesce(new, old) AS merged", f"{action_expr} AS action"
        )
        .selectExpr("order_id", "merged.*", "action")
    )
