"""Test nearest neighbour search and embedding deduplication against brute-force results."""

from math import inf, nan

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.definitions import EMBEDDING_GROUPS_SQL, EXACT_NEIGHBOURS_SQL
from tallyhouse.llm.embedding_dedup import QuantizedVectors, find_embedding_duplicates
from tallyhouse.llm.neighbours import CollisionSearchConfig, find_nearest_neighbours
from tests.llm.corpus import embeddings
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
)

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]


def recall(actual, expected) -> float:
    scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_sorted_rows(actual)
    }
    expected_rows = collect_sorted_rows(expected)
    hits = [
        (scores[query_id, vec_id], exact_score)
        for query_id, _, vec_id, exact_score in expected_rows
        if (query_id, vec_id) in scores
    ]
    assert len(scores) == len(expected_rows)
    assert all(
        score == pytest.approx(exact_score, abs=1e-12) for score, exact_score in hits
    )
    return len(hits) / len(expected_rows)


def run_reference_sql(statement, df):
    connection = duckdb.connect()
    connection.register("embeddings", df.select("vec_id", "embedding").toArrow())
    return connection.sql(statement).to_arrow_table()


def test_neighbours_query_recall_is_at_least_90_percent(spark, data_dir):
    expected = (
        create_duckdb_connection(data_dir).sql(EXACT_NEIGHBOURS_SQL).to_arrow_table()
    )
    assert recall(queries.embedding_neighbours(spark, data_dir), expected) >= 0.9


@pytest.mark.parametrize("shard_rows", [700, 10_000])
def test_recall_on_unclustered_vectors_across_shards_and_query_blocks(
    spark, shard_rows
):
    vectors = np.random.default_rng(1).standard_normal((5_000, 64))
    df = embeddings(spark, enumerate(vectors.tolist()))
    config = CollisionSearchConfig(shard_rows=shard_rows, query_block_rows=40)
    neighbours_df = find_nearest_neighbours(
        df.filter("vec_id % 50 = 0"), df, 5, search=config
    )
    assert recall(neighbours_df, run_reference_sql(EXACT_NEIGHBOURS_SQL, df)) >= 0.95


def test_search_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(unusual_spark):
    rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 0.0]),
        *[(4, [1e300, 0.0])] * 2,
        (7, [-1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (8, [1.0, 0.0, 0.0]), *enumerate(INVALID_VECTORS, 10)]
    df = embeddings(unusual_spark, rows)
    neighbours_df = find_nearest_neighbours(df.filter("vec_id NOT IN (4, 7, 9)"), df, 5)
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 4, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 7, -1.0),
    ]


def test_duplicate_vectors_across_shards_are_ranked_by_id(spark):
    df = embeddings(
        spark, [(vec_id, [1.0, float(vec_id % 3)]) for vec_id in range(300)]
    )
    config = CollisionSearchConfig(shard_rows=20)
    neighbours_df = find_nearest_neighbours(
        df.filter("vec_id = 6"), df, 4, search=config
    )
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_duplicate_groups_match_brute_force_near_threshold(unusual_spark):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((60, 8)))
    for _ in range(440):
        base_vector = vectors[0 if rng.random() < 0.3 else rng.integers(len(vectors))]
        noise = rng.choice([0, 0.02, 0.12, 0.12, 0.2]) * rng.standard_normal(8)
        vectors.append(base_vector + noise * np.linalg.norm(base_vector))
    df = embeddings(unusual_spark, enumerate(vector.tolist() for vector in vectors))
    groups_df = find_embedding_duplicates(df, block_rows=30)
    assert_same_rows(groups_df, run_reference_sql(EMBEDDING_GROUPS_SQL, df))


def test_groups_query_matches_reference_sql(spark, data_dir):
    expected = (
        create_duckdb_connection(data_dir).sql(EMBEDDING_GROUPS_SQL).to_arrow_table()
    )
    assert_same_rows(queries.embedding_groups(spark, data_dir), expected)


@settings(deadline=None)
@given(st.integers(0, 2**32), st.sampled_from([1, 2, 64, 1_500]))
def test_quantized_bound_never_prunes_pair_at_threshold(seed, dimension):
    vectors = np.random.default_rng(seed).standard_cauchy((2, dimension))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    [(left_indices, _)] = QuantizedVectors.of(unit_vectors).possible_pairs(
        np.array([0]), np.array([1]), unit_vectors[0] @ unit_vectors[1]
    )
    assert len(left_indices) == 1


def test_invalid_vectors_are_singletons_and_duplicate_rows_count_as_edges(spark):
    rows = [(3, [1.0, 0.0]), (3, [1.0, -0.0]), (None, [5.0, 0.1]), (4, [1e-300, 0.0])]
    rows += [(1, [1.0, 0.0, 0.0]), *enumerate(INVALID_VECTORS * 2, 10)]
    assert collect_sorted_rows(find_embedding_duplicates(embeddings(spark, rows))) == [
        (None, 3, 3, False),
        (1, 0, 1, True),
        (3, 3, 3, True),
        (3, 3, 3, True),
        (4, 3, 3, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 22)),
    ]


def test_empty_input_produces_no_neighbours_or_groups(spark):
    df = embeddings(spark, [])
    assert find_nearest_neighbours(df, df, 5).isEmpty()
    assert find_embedding_duplicates(df).isEmpty()
