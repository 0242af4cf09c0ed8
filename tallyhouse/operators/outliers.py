"""Iteratively remove outliers from groups of 2D points until each group's centroid converges.

Each iteration computes the centroid of a group's remaining points and drops those whose squared
distance from it exceeds `SPREAD_FACTOR` times the mean squared distance. Iteration stops when no
points are dropped. Groups that fit in one task are trimmed in memory in a single pass. Larger
groups stay distributed and require one pass per iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.operators.groups import MAX_GROUP_ROWS, split_by_group_size
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

SPREAD_FACTOR = 9
# Among n points, no squared distance exceeds n - 1 times the mean squared distance, so groups this
# small never have outliers.
_MAX_UNTRIMMED_POINTS = SPREAD_FACTOR + 1


def compute_trimmed_centroids(
    df: DataFrame,
    group_col: str,
    x_col: str,
    y_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return each group's distinct `point_count`, inlier count (`kept_count`) and inlier centroid.

    The group and coordinate columns must not contain nulls.
    """
    distinct_df = df.select(group_col, x_col, y_col).toDF("id", "x", "y").distinct()
    small_groups_df, large_groups_df = split_by_group_size(
        distinct_df, "id", max_group_rows
    )
    centroid_dfs = [_trim_in_memory(small_groups_df)]
    if large_groups_df is not None:
        centroid_dfs.append(_trim_distributed(large_groups_df))
    return union_all(centroid_dfs).toDF(
        group_col, "point_count", "kept_count", x_col, y_col
    )


def _trim_in_memory(points_df: DataFrame) -> DataFrame:
    def trim_group(group: pa.Table) -> pa.Table:
        x = group["x"].to_numpy()
        y = group["y"].to_numpy()
        # Sort so that floating-point sums do not depend on input row order.
        inliers = np.column_stack([x, y])[np.lexsort([x, y])]
        while len(inliers) > _MAX_UNTRIMMED_POINTS:
            squared_distances = np.square(inliers - inliers.mean(axis=0)).sum(axis=1)
            is_inlier = squared_distances <= SPREAD_FACTOR * squared_distances.mean()
            if is_inlier.all():
                break
            inliers = inliers[is_inlier]
        mean_x, mean_y = inliers.mean(axis=0)
        counts = {"point_count": [len(group)], "kept_count": [len(inliers)]}
        return pa.table({"id": group["id"][:1], **counts, "x": [mean_x], "y": [mean_y]})

    id_type = points_df.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, point_count BIGINT, kept_count BIGINT, x DOUBLE, y DOUBLE"
    return points_df.groupBy("id").applyInArrow(trim_group, schema)


def _trim_distributed(points_df: DataFrame) -> DataFrame:
    """Trim outliers from large groups, using one distributed pass per iteration.

    The points are materialized once. Each pass stores only per-group counts and bounding circles.
    """
    points_df = materialize(points_df)
    squared_radius_sql = f"{SPREAD_FACTOR} * (var_pop(x) + var_pop(y))"
    aggregates = [
        F.count("*").alias("kept_count"),
        F.expr(
            f"struct(avg(x) AS x, avg(y) AS y, {squared_radius_sql} AS reach) AS circle"
        ),
    ]
    groups_df = (
        points_df.groupBy("id")
        .agg(*aggregates)
        .selectExpr(
            "*",
            "kept_count AS point_count",
            "array(circle) AS circles",
            "true AS shrank",
        )
    )
    is_active_sql = f"shrank AND kept_count > {_MAX_UNTRIMMED_POINTS}"
    converged_dfs = []
    while True:
        groups_df = materialize(groups_df)
        converged_dfs.append(groups_df.filter(f"NOT ({is_active_sql})"))
        active_df = groups_df.filter(is_active_sql)
        if active_df.isEmpty():
            break
        is_inlier_sql = " AND ".join(
            _within_circle_sql(f"circles[{i}]") for i in range(len(converged_dfs))
        )
        inliers_df = join_dimension(
            points_df, active_df.select("id", "circles"), "id", "inner"
        ).filter(is_inlier_sql)
        groups_df = (
            active_df.selectExpr("id", "point_count", "circles", "kept_count AS before")
            .join(inliers_df.groupBy("id").agg(*aggregates), "id")
            .selectExpr(
                "id",
                "kept_count",
                "circle",
                "point_count",
                "array_append(circles, circle) AS circles",
                "kept_count < before AS shrank",
            )
        )
    return union_all(converged_dfs).select(
        "id", "point_count", "kept_count", "circle.x", "circle.y"
    )


def _within_circle_sql(circle: str) -> str:
    return f"pow(x - {circle}.x, 2) + pow(y - {circle}.y, 2) <= {circle}.reach"
