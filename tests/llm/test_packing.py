"""Packing assigns every token once, separates conflicting chunks and picks the best-fit bin."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import queries
from tallyhouse.llm.columns import BATCH_SIZE, limit_arrow_batch_size
from tallyhouse.llm.packing import pack_best_fit, pack_sequences
from tallyhouse.llm.simhash import simhash
from tests.llm.corpus import compute_component_roots, prose, with_conflicting_columns
from tests.support import collect_sorted_rows

CONFLICT_MASKS = st.sampled_from([0, 1, 2, 4, 1 << 70])


def make_packing_input(spark, rows):
    schema = "doc_id long, n_tokens long, source string, cluster_id long"
    return with_conflicting_columns(create_literal_df(spark, rows, schema))


def validate_and_collect_bins(packed_df, capacity) -> list[list[dict]]:
    """Return each bin's chunks, asserting they are contiguous, fit and do not conflict."""
    bins = defaultdict(list)
    for chunk in packed_df.filter("length > 0").toArrow().sort_by("offset").to_pylist():
        assert chunk["offset"] == sum(
            other["length"] for other in bins[chunk["bin_id"]]
        )
        assert chunk["offset"] + chunk["length"] <= capacity
        for column in ("source", "cluster_id"):
            assert chunk[column] not in {
                other[column] for other in bins[chunk["bin_id"]]
            } - {None}
        bins[chunk["bin_id"]].append(chunk)
    return list(bins.values())


@given(
    st.lists(st.tuples(st.integers(1, 10), CONFLICT_MASKS, CONFLICT_MASKS), max_size=60)
)
def test_best_fit_selects_fullest_compatible_bin(chunks):
    bins = []
    for chunk, placement in zip(chunks, pack_best_fit(chunks, 10), strict=True):
        candidates = [
            (bin_id, sum(other[0] for other in bin_chunks))
            for bin_id, bin_chunks in enumerate([*bins, []])
            if sum(other[0] for other in bin_chunks) + chunk[0] <= 10
            and not any(
                other[1] & chunk[1] or other[2] & chunk[2] for other in bin_chunks
            )
        ]
        assert placement == max(candidates, key=lambda candidate: candidate[1])
        bins += [[]] * (placement[0] == len(bins))
        bins[placement[0]].append(chunk)


def test_skewed_input_is_balanced_across_shards_and_fully_packed(unusual_spark):
    rng = Random(6)
    rows = [
        (
            doc_id,
            rng.randint(1, 260),
            rng.choice("aaabcdefg"),
            rng.choice([0, doc_id, doc_id]),
        )
        for doc_id in range(1, 2_000)
    ] + [(0, 7, "h", None)] * 1_000
    docs_df = make_packing_input(unusual_spark, rows)
    packed_df = pack_sequences(docs_df, 100, shard_pieces=300)
    tokens_per_doc = Counter()
    chunks_per_shard = Counter()
    for chunk in (
        chunk
        for bin_chunks in validate_and_collect_bins(packed_df, 100)
        for chunk in bin_chunks
    ):
        assert chunk["start"] == 100 * chunk["piece"]
        tokens_per_doc[chunk["doc_id"]] += chunk["length"]
        chunks_per_shard[chunk["bin_id"] >> 32] += 1
    assert tokens_per_doc == {doc_id: n_tokens for doc_id, n_tokens, *_ in rows} | {
        0: 7_000
    }
    assert max(chunks_per_shard.values()) < 400
    assert collect_sorted_rows(
        pack_sequences(docs_df.repartition(5), 100, shard_pieces=300)
    ) == collect_sorted_rows(packed_df)


def test_partial_bins_are_repacked_across_shards(spark):
    rows = [(doc_id, 10, None, None) for doc_id in range(600)] + [(600, 0, None, None)]
    packed_df = pack_sequences(make_packing_input(spark, rows), 100, shard_pieces=50)
    assert len(validate_and_collect_bins(packed_df, 100)) == 60
    assert collect_sorted_rows(packed_df, "doc_id", "length") == [
        row[:2] for row in rows
    ]


def test_packing_handles_edge_case_rows(spark):
    rows = [(1, None, "a", 1), (2, 0, "a", 1), (3, -4, None, None), (4, 25, "a", 2)]
    rows += [(None, 2, None, None), (None, 2, None, None), (5, 1, "b", 2)]
    packed_df = pack_sequences(make_packing_input(spark, rows), 10)
    assert collect_sorted_rows(
        packed_df.filter("bin_id IS NULL"), "doc_id", "length"
    ) == [(1, 0), (2, 0), (3, 0)]
    lengths = sorted(
        [chunk["length"] for chunk in bin_chunks]
        for bin_chunks in validate_and_collect_bins(packed_df, 10)
    )
    assert lengths == [[1], [5, 2, 2], [10], [10]]


def test_packed_sequences_query_preserves_tokens_with_high_utilization(spark, data_dir):
    packed_df = queries.packed_sequences(spark, data_dir)
    token_counts = collect_sorted_rows(
        queries.document_token_counts(spark, data_dir), "doc_id", "n_tokens"
    )
    assert (
        collect_sorted_rows(packed_df.groupBy("doc_id").sum("length")) == token_counts
    )
    assert sum(n_tokens for _, n_tokens in token_counts) > 0.97 * 2_048 * len(
        validate_and_collect_bins(packed_df, 2_048)
    )


def test_near_duplicates_from_different_sources_are_packed_separately(spark):
    rng = Random(15)
    base_text = prose(rng, 300)
    texts = [f"{base_text} x{i}" for i in range(12)] + [prose(rng, 50)]
    rows = [(i % 3 or None, str(i), text) for i, text in enumerate(texts)]
    schema = "doc_id long, source string, text string"
    docs_df = with_conflicting_columns(create_literal_df(spark, rows, schema))
    fingerprints = [
        bits % 2**64
        for _, bits in collect_sorted_rows(
            docs_df.select(docs_df.source.cast("int"), simhash())
        )
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    cluster_ids = compute_component_roots(len(texts), edges)
    bins = validate_and_collect_bins(queries.pack_documents(docs_df), 2_048)
    clusters_per_bin = [
        [cluster_ids[int(chunk["source"])] for chunk in bin_chunks]
        for bin_chunks in bins
    ]
    assert edges and all(
        len(set(clusters)) == len(clusters) for clusters in clusters_per_bin
    )
    assert sorted(
        cluster_id for clusters in clusters_per_bin for cluster_id in clusters
    ) == sorted(cluster_ids)
    assert len(clusters_per_bin) == max(Counter(cluster_ids).values())


def test_token_count_and_fingerprint_udfs_share_one_arrow_eval_node(
    spark, stored_plans
):
    docs_df = create_literal_df(
        spark, [(1, "web", "a cat")], "doc_id long, source string, text string"
    )
    assert collect_sorted_rows(queries.pack_documents(docs_df), "length") == [(2,)]
    assert stored_plans[0].count("ArrowEvalPython") == 1


def test_limit_arrow_batch_size_caps_udf_input_bytes(spark):
    @F.arrow_udf("long")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    batch_sizes_df = spark.range(1_000, numPartitions=1).select(
        get_batch_bytes(F.expr("rpad(string(id), 10000, 'x')"))
    )
    with limit_arrow_batch_size(spark):
        rows = collect_sorted_rows(batch_sizes_df)
    assert len(rows) == 1_000 and max(rows)[0] < 1.1 * BATCH_SIZE


def test_input_without_tokens_produces_no_bins(spark):
    assert pack_sequences(make_packing_input(spark, []), 10).isEmpty()
    assert collect_sorted_rows(
        pack_sequences(make_packing_input(spark, [(1, 0, None, None)]), 10), "bin_id"
    ) == [(None,)]
