"""Approximate profiles built from mergeable, bounded-size sketches. Only sketches are shuffled."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import Tables
from tallyhouse.functions.lineage import LOADED_AT, load_month
from tallyhouse.operators.cells import UnpivotedCells, ColumnRef
from tallyhouse.operators.measures import evaluate_measures
from tallyhouse.operators.profiling import Candidates, build_column_measure, hashed_sql

PERCENTILES = (1, 25, 50, 75, 99)
HEAVY_HITTER_THRESHOLD = 0.01

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_500
# 2^14 buckets give a standard error of 0.8% in at most 16 KiB.
_DISTINCT_SKETCH_BITS = 14
# Pre-merge large sketches in this many groups, so no task merges a sketch from every partition.
_MERGE_GROUPS = 256


def estimate_quantiles(
    tables: Tables, candidates: Candidates, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the exact `valid_count` and approximate `value` per numeric column and `percent`."""
    fractions_sql = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    metrics = {
        "valid_count": "count({parsed})",
        "quantiles": f"percentile_approx(DOUBLE({{parsed}}), {fractions_sql}, {_QUANTILE_ACCURACY})",
    }
    measures = [
        build_column_measure(ref, metrics, target_type)
        for ref, target_type in candidates.items()
    ]
    return (
        evaluate_measures(tables, measures)
        .selectExpr("*", f"posexplode(array({', '.join(map(str, percentiles))}))")
        .selectExpr(
            "table_name",
            "column_name",
            "col AS percent",
            "valid_count",
            "quantiles[pos] AS value",
        )
    )


def find_heavy_hitters(
    tables: Tables,
    columns: Sequence[ColumnRef],
    threshold: float = HEAVY_HITTER_THRESHOLD,
) -> DataFrame:
    """Find values that make up a large fraction of a column's non-null rows, using top-k sketches.

    Every value with a frequency of at least `threshold` is reported, and none below half of it. The
    sketch is sized to keep the error in `estimated_count` below `threshold / 4 * non_null_rows`.
    """
    cells = UnpivotedCells(tables, columns)
    max_items_tracked = ceil(15 / threshold)
    sketches = (
        cells.frame.filter("value IS NOT NULL")
        .selectExpr("*", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("column_id", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            F.count("*").alias("non_null_rows"),
        )
        .groupBy("column_id")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("non_null_rows").alias("non_null_rows"),
        )
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {ceil(2 / threshold)}))"
    return cells.named(
        sketches.selectExpr(
            "column_id", f"{top_k_sql} AS (value, estimated_count)", "non_null_rows"
        ).filter(f"estimated_count >= {0.75 * threshold}D * non_null_rows")
    )


def sketch_months(tables: Tables, columns: Sequence[ColumnRef]) -> DataFrame:
    """Compute `row_count` and an HLL `sketch` of distinct values per column and `load_month`."""
    cells = UnpivotedCells(tables, columns, carried=[LOADED_AT])
    return cells.named(
        cells.frame.groupBy("column_id", load_month().alias("load_month")).agg(
            F.count("*").alias("row_count"),
            F.expr(
                f"hll_sketch_agg({hashed_sql('value')}, {_DISTINCT_SKETCH_BITS}) AS sketch"
            ),
        )
    )


def distinct_to_date(sketches: DataFrame) -> DataFrame:
    """Merge `sketch_months` outputs to estimate `month_distinct` and running `total_distinct`."""
    cumulative_window = Window.partitionBy("table_name", "column_name").orderBy(
        "load_month"
    )
    return (
        sketches.groupBy("table_name", "column_name", "load_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .withColumns(
            {
                "month_distinct": F.hll_sketch_estimate("sketch"),
                "total_distinct": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(cumulative_window)
                ),
            }
        )
        .drop("sketch")
    )
