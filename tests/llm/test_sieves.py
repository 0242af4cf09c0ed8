"""Bloom-filtered joins match plain joins at any saturation and avoid shuffling most rows."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.sieves import (
    MAX_WORDS,
    _split_by_bloom_filter,
    deduplicate_selected_keys,
    sparse_left_join,
)
from tests.support import get_physical_plan, collect_sorted_rows

# Size limits that leave the Bloom filter sparse, heavily loaded, and too saturated to use.
MAX_WORDS_VALUES = [MAX_WORDS, 12, 1]


def keyed(spark, n_rows):
    return spark.range(0, n_rows, 1, 2).selectExpr(
        "id % 900 AS key", "'w' AS word", "7 AS BITS"
    )


@pytest.mark.parametrize("max_words", MAX_WORDS_VALUES)
def test_deduplication_keeps_one_row_per_selected_key(unusual_spark, max_words):
    df = keyed(unusual_spark, 1_000)
    selection_df = df.groupBy("key").agg(
        F.expr("key % 3 > 0 AS wanted"), F.expr("count(*) copies")
    )
    deduplicated_df = deduplicate_selected_keys(df, selection_df, "key", max_words)
    assert collect_sorted_rows(deduplicated_df) == [
        (key, "w", 7) for key in range(900) if key % 3
    ]


@pytest.mark.parametrize("max_words", MAX_WORDS_VALUES)
def test_sparse_left_join_preserves_rows_and_finds_all_matches(
    unusual_spark, max_words
):
    dimension_df = unusual_spark.range(0, 900, 3, 2).selectExpr(
        "id AS key", "-id AS value"
    )
    joined_df = sparse_left_join(
        keyed(unusual_spark, 1_000), dimension_df, "key", max_words
    )
    keys = sorted(i % 900 for i in range(1_000))
    assert collect_sorted_rows(joined_df) == [
        (key, "w", 7, None if key % 3 else -key) for key in keys
    ]


def test_bloom_filter_is_used_only_when_dimension_is_too_large_to_broadcast(
    spark, unusual_spark
):
    def uses_bloom_filter(session) -> bool:
        joined_df = sparse_left_join(
            keyed(session, 1_000), session.range(10).toDF("key"), "key"
        )
        return "bit_or" in get_physical_plan(joined_df)

    assert uses_bloom_filter(unusual_spark) and not uses_bloom_filter(spark)


def test_bloom_filter_has_low_false_positive_rate(spark):
    candidates_df, _ = _split_by_bloom_filter(
        spark.range(50_000), spark.range(5_000), "id", MAX_WORDS
    )
    assert 5_000 <= candidates_df.count() < 5_000 + 0.02 * 45_000
