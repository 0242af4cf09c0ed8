"""Per-group order statistics that handle skewed groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

MAX_GROUP_ROWS = 100_000


def split_by_group_size(
    df: DataFrame, group_column: str, max_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in a task's memory and oversized groups (None if absent).

    The input is materialized so that it is computed only once. The group column must not be null.
    """
    df = materialize(df)
    large_groups_df = (
        df.groupBy(group_column)
        .count()
        .filter(f"count > {max_rows}")
        .select(group_column)
    )
    if large_groups_df.isEmpty():
        return df, None
    large_groups_df = materialize(large_groups_df)
    return join_dimension(
        df, large_groups_df, group_column, "left_anti"
    ), join_dimension(df, large_groups_df, group_column, "left_semi")


def rank_within_groups(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    A window would sort a whole group in one task. Instead, range partitioning splits a large group
    into slices, and a window over one row per slice computes the offsets. The sorted rows are
    materialized so that row numbers are stable across task retries. Group columns must not be
    null, and rows that tie on `order_by` stay in the same slice.
    """
    sort_key = [*group_by, *order_by]
    slice_key = [*group_by, "_slice"]
    sorted_df = materialize(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    group_window = Window.partitionBy(*group_by or [F.lit(0)])
    cumulative_window = group_window.orderBy("_slice")
    offsets_df = (
        sorted_df.groupBy(*slice_key)
        .agg(F.count("*").alias("_rows"), F.max("_row").alias("_last_row"))
        .select(
            *slice_key,
            (F.sum("_rows").over(cumulative_window) - F.col("_last_row")).alias(
                "_shift"
            ),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return sorted_df.join(offsets_df, slice_key).select(
        *df.columns, F.expr("_row + _shift AS position"), "group_size"
    )


def compute_distinct_medians(
    df: DataFrame,
    group_column: str,
    columns: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return each group's `distinct_rows` count and each column's exact median over those rows.

    The group column and value columns must not be null.
    """
    distinct_df = df.select(group_column, *columns).distinct()
    small_groups_df, large_groups_df = split_by_group_size(
        distinct_df, group_column, max_group_rows
    )
    median_exprs = [F.median(name).alias(name) for name in columns]
    small_group_medians_df = small_groups_df.groupBy(group_column).agg(
        F.count("*").alias("distinct_rows"), *median_exprs
    )
    if large_groups_df is None:
        return small_group_medians_df
    return small_group_medians_df.unionByName(
        _compute_medians_by_rank(large_groups_df, group_column, columns)
    )


def _compute_medians_by_rank(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    # The hash is a tiebreaker that lets a long run of equal values be split across partitions.
    values_df = df.select(
        group_column, F.xxhash64(*columns).alias("tie"), F.posexplode(F.array(*columns))
    )
    mean_exprs = [
        F.expr(f"avg(col) FILTER (WHERE pos = {index})").alias(name)
        for index, name in enumerate(columns)
    ]
    return (
        rank_within_groups(values_df, ["col", "tie"], [group_column, "pos"])
        .filter("2 * position BETWEEN group_size AND group_size + 2")
        .groupBy(group_column)
        .agg(F.max("group_size").alias("distinct_rows"), *mean_exprs)
    )


def min_text_sql(text: str) -> str:
    """Return a SQL aggregate equivalent to `min(text)` that avoids sort-based aggregation.

    Spark only hash-aggregates strings alongside an aggregate with an object buffer. The
    always-empty `collect_list` provides one, which enables ObjectHashAggregate.
    """
    return f"coalesce(min({text}), get(collect_list(STRING(NULL)), 0))"


def mode_sql(value: str, count: str, where: str = "true") -> str:
    """Return a SQL aggregate for the mode of pre-counted non-null values, the smallest on a tie."""
    sort_key = f"struct(-{count} AS rarity, {value} AS value)"
    return f"min(IF({value} IS NOT NULL AND {where}, {sort_key}, NULL)).value"


def add_row_numbers(metrics_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a metrics table and prepend a 1-based `position` column.

    Sorts in a single partition, so use it only for tables with one row per table, column or check.
    """
    sorted_df = metrics_df.repartition(1).sortWithinPartitions(*order_by)
    return sorted_df.selectExpr(
        "INT(monotonically_increasing_id() + 1) AS position", "*"
    )
