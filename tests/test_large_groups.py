"""Test operators that distribute large groups across tasks against brute-force references."""

from collections import defaultdict
from itertools import pairwise
from random import Random
from statistics import fmean, median

import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import compute_distinct_medians, rank_within_groups
from tallyhouse.operators.outliers import compute_trimmed_centroids
from tallyhouse.operators.records import build_scd2_history
from tallyhouse.plans import sql
from tallyhouse.plans.locations import geolocation_outlier_trimming
from tallyhouse.sources.warehouse import read_raw
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
)

POINT_SCHEMA = "zip STRING, x DOUBLE, y DOUBLE"


@pytest.fixture(scope="module")
def points() -> list[tuple[str, float, float]]:
    rng = Random(5)
    outliers = [(40.0, 40.0), (9.0, 0.0), (0.0, -4.5)]
    groups = {
        "hot": [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(301)] + outliers,
        "line": [(1.0, float(i % 70)) for i in range(90)],
        "copies": [(-0.0, 3.0), (0.0, 3.0)] * 40,
        "ten": [(i / 100, 0.0) for i in range(9)] + [(50.0, 0.0)],
        "eleven": [(i / 100, 0.0) for i in range(10)] + [(50.0, 0.0)],
    }
    rows = [(key, *point) for key, coords in groups.items() for point in coords]
    return rng.sample(rows, len(rows))


def group_points(rows) -> list[tuple[str, set[tuple[float, float]]]]:
    groups = defaultdict(set)
    for key, x, y in rows:
        groups[key].add((x, y))
    return sorted(groups.items())


def reference_trim_outliers(key: str, coords: set[tuple[float, float]]):
    remaining = coords
    while True:
        centroid = [fmean(axis) for axis in zip(*remaining, strict=True)]
        sq_distances = {
            p: (p[0] - centroid[0]) ** 2 + (p[1] - centroid[1]) ** 2 for p in remaining
        }
        threshold = 9 * fmean(sq_distances.values())
        inliers = {point for point in remaining if sq_distances[point] <= threshold}
        if inliers == remaining:
            return pytest.approx((key, len(coords), len(remaining), *centroid))
        remaining = inliers


@pytest.mark.parametrize("max_group_rows", [50, 1000])
def test_single_task_and_distributed_trimming_match_reference(
    unusual_spark, points, max_group_rows
):
    df = create_literal_df(unusual_spark, points, POINT_SCHEMA)
    centroids = collect_sorted_rows(
        compute_trimmed_centroids(df, "zip", "x", "y", max_group_rows)
    )
    assert centroids == [
        reference_trim_outliers(*group) for group in group_points(points)
    ]
    assert [row[0] for row in centroids if row[2] < row[1]] == ["eleven", "hot"]


@pytest.mark.parametrize("tables", ["data_dir", "dirty_dir", "empty_dir"])
def test_geolocation_outlier_trimming_matches_reference(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    groups = group_points(
        create_duckdb_connection(input_dir).sql(sql.render_sql("zip_points")).fetchall()
    )
    centroids = collect_sorted_rows(geolocation_outlier_trimming(spark, input_dir))
    assert centroids == [reference_trim_outliers(*group) for group in groups]


@pytest.mark.parametrize("max_group_rows", [0, 50, 1000])
def test_medians_are_exact_for_any_group_size(unusual_spark, points, max_group_rows):
    df = create_literal_df(unusual_spark, points, POINT_SCHEMA)
    assert collect_sorted_rows(
        compute_distinct_medians(df, "zip", ["x", "y"], max_group_rows)
    ) == [
        pytest.approx((key, len(coords), *map(median, zip(*coords, strict=True))))
        for key, coords in group_points(points)
    ]


def test_ranks_are_consecutive_across_partitions(unusual_spark):
    df = unusual_spark.range(600).selectExpr(
        "IF(id < 590, 'hot', 'cold') AS g", "-id AS v"
    )
    assert collect_sorted_rows(rank_within_groups(df, ["v"], ["g"])) == [
        *(("cold", -599 + i, i + 1, 10) for i in range(10)),
        *(("hot", -589 + i, i + 1, 590) for i in range(590)),
    ]


def test_connected_components_handles_long_chains_and_high_degree_nodes(unusual_spark):
    nodes = [f"n{node_id}" for node_id in Random(1).sample(range(1000), 1000)]
    chain = nodes[:600]
    star = nodes[600:990]
    ring = nodes[990:999]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(ring + ring),
        (nodes[999], nodes[999]),
    ]
    roots_df = connected_components(
        create_literal_df(unusual_spark, edges, "a STRING, b STRING")
    )
    assert collect_sorted_rows(roots_df) == sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )


def test_distributed_scd2_history_matches_reference(unusual_spark, dirty_dir):
    orders_df = read_raw(unusual_spark, dirty_dir)["orders"]
    expected = (
        create_duckdb_connection(dirty_dir)
        .sql(sql.render_sql("order_status_history"))
        .to_arrow_table()
    )
    assert_same_rows(
        build_scd2_history(orders_df, ["order_id"], "order_status", max_loads=2),
        expected,
    )
