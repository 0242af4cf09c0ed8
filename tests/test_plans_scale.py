"""Tests for physical plan properties that affect scalability on large, skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from tallyhouse.jobs.stage import build_model
from tallyhouse.marketplace.models import MODELS
from tallyhouse.operators import joins
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.monitoring import profile_months
from tallyhouse.plans import (
    checks,
    deliveries,
    locations,
    orders,
    parties,
    profiles,
    violations,
)
from tallyhouse.sources.warehouse import read_raw


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_table_scans(formatted_plan: str) -> Counter:
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet", formatted_plan))


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
@pytest.mark.parametrize("adaptive", ["true", "false"], ids=["adaptive", "salted"])
def test_dimension_join_splits_hot_key_across_tasks(spark, how, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    hot_key = -1 if how == "left_anti" else 0
    ids_df = session.range(0, 60_000, numPartitions=10)
    fact_df = ids_df.selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key", "md5(STRING(id)) AS payload"
    )
    dimension_df = (
        ids_df.selectExpr("id + 0 AS key").repartition(5).groupBy("key").count()
    )

    joined_df = join_dimension(fact_df, dimension_df, "key", how).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = joined_df.collect()
    hot_rows_per_task = Counter(row.task for row in rows if row.key == hot_key)
    assert len(rows) == (20_000 if how == "left_anti" else 60_000)
    assert hot_rows_per_task.total() == 20_000
    assert max(hot_rows_per_task.values()) <= 4_500


@pytest.mark.parametrize(
    "query",
    [
        profiles.column_profile,
        profiles.type_compatibility,
        profiles.type_suggestions,
        profiles.value_pattern_profile,
        lambda spark, folder: profile_months(
            read_raw(spark, folder, "orders", "geolocation")
        ),
    ],
)
def test_profiles_scan_each_table_once_without_sorting(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir), "formatted")
    assert set(count_table_scans(plan).values()) == {1}
    assert not re.search(r"\bSort\b", plan)


def test_check_suite_avoids_joins_and_prunes_free_text_columns(
    spark, data_dir, plan_of
):
    plan = plan_of(checks.check_suite(spark, data_dir), "formatted")
    assert "Join" not in plan and "review_comment_message" not in plan
    assert count_table_scans(plan)["raw_order_reviews"] == 1


def test_csv_validation_parses_files_once_without_shuffle(spark, data_dir, plan_of):
    valid_files_df = deliveries.csv_file_validation(spark, data_dir).filter(
        "status = 'ok'"
    )
    plan = plan_of(valid_files_df, "formatted")
    assert "Exchange" not in plan and plan.count("RLIKE") == 1
    assert "PushedFilters: [IsNotNull(source_name)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        checks.check_custom_rules,
        locations.address_consistency,
        orders.category_revenue_monthly,
        orders.reconciliation_gaps,
        parties.repeat_customers,
        parties.seller_attribution,
        violations.violations_relationships,
    ],
)
def test_joins_do_not_force_broadcasts_or_collect_groups(
    unusual_spark, data_dir, plan_of, query
):
    plan = plan_of(query(unusual_spark, data_dir))
    assert not re.search("Broadcast|Cartesian|Window|collect_|Python", plan)


def test_dimension_join_needs_no_extra_pass_with_many_partitions(
    spark, data_dir, stored_plans, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    monkeypatch.setattr(joins, "computed", pytest.fail)
    orders.category_revenue_monthly(session, data_dir)
    assert not stored_plans


def test_salted_joins_compute_each_table_once(spark, data_dir, plan_of, stored_plans):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    final_plan = plan_of(orders.category_revenue_monthly(session, data_dir))
    assert (
        len(
            re.findall(
                "FileScan.*order_item_id", "\n".join([*stored_plans, final_plan])
            )
        )
        == 1
    )


def test_relationship_checks_anti_join_distinct_child_keys_per_parent(
    unusual_spark, data_dir, stored_plans
):
    violations.violations_relationships(unusual_spark, data_dir)
    (plan,) = stored_plans
    assert plan.count("LeftAnti") == 6 and plan.count("Union") == 1
    assert "_source_file" not in plan


def test_file_drops_are_parsed_once_without_shuffling_text(
    unusual_spark, dirty_dir, tmp_path, stored_plans
):
    for _ in range(2):
        stored_plans.clear()
        deliveries.drop_load_atomic(unusual_spark, dirty_dir, str(tmp_path))
        (parsing_plan,) = [plan for plan in stored_plans if "file_text" in plan]
        assert "Exchange" not in parsing_plan
    assert re.search(r"DataFilters: \[drop_id#\d+L IN", parsing_plan)


def test_valid_rows_drop_raw_text_before_metrics_collection(
    warehouse, dirty_dir, stored_plans
):
    raw_df = read_raw(warehouse.spark, dirty_dir, "geolocation")["geolocation"]
    build_model(warehouse, MODELS["stg_geolocation"], raw_df)
    (plan,) = stored_plans
    downstream_plan, upstream_plan = plan.split("CollectMetrics")
    assert "AS _raw_row" in upstream_plan and "AS _raw_row" not in downstream_plan
