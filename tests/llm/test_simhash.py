"""SimHash fingerprints and groups match a brute-force, all-pairs reference implementation."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    _build_band_masks,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tallyhouse.sources.warehouse import read_table
from tests.llm.corpus import documents, compute_component_roots, prose
from tests.support import collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_clusters(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return compute_component_roots(len(fingerprints), edges)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_simhash_groups_query_matches_all_pairs_reference(spark, data_dir):
    doc_ids, texts = zip(
        *collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    group_ids = [doc_ids[root] for root in reference_clusters(fingerprints)]
    expected = list(
        zip(doc_ids, (f"{value:016x}" for value in fingerprints), group_ids)
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, data_dir)) == expected


@pytest.mark.parametrize("distance", [3, 5])
def test_grouping_handles_transitive_matches_and_skewed_buckets(
    unusual_spark, distance
):
    rng = Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(1_200):
        parent = fingerprints[0] if rng.random() < 0.4 else rng.choice(fingerprints)
        flipped_bits = rng.sample(range(64), rng.randint(0, distance + 2))
        fingerprints.append(parent ^ sum(1 << bit for bit in flipped_bits))
    fingerprints_df = create_literal_df(
        unusual_spark, enumerate(map(signed, fingerprints)), "key long, node long"
    )
    groups_df = group_fingerprints(fingerprints_df, distance, block_rows=32)
    assert collect_sorted_rows(groups_df, "key", "component_id") == list(
        enumerate(reference_clusters(fingerprints, distance))
    )


@pytest.mark.parametrize("cell_bits", [1, 15, 25, 31])
def test_band_masks_tolerate_any_three_bit_flips_at_every_corpus_size(cell_bits):
    masks = _build_band_masks(cell_bits, 3)
    for a, b, c in combinations(range(64), 3):
        assert any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks)


def test_edge_case_rows_are_preserved_and_grouped(spark):
    long_text = prose(Random(1), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\x0b"),
        (4, "One\x0cTWO"),
        (4, "one two"),
        (5, "É a"),
    ]
    rows += [
        (6, "é a"),
        (7, "a b c d"),
        (None, "ONE two"),
        (None, "alone"),
        (8, long_text),
        (8, long_text),
    ]
    group_ids = [1, 1, 1, 4, 4, 5, 6, 7, 4, None, 8, 8]
    expected = [
        (doc_id, signed(reference_fingerprint(text)), group_id)
        for (doc_id, text), group_id in zip(rows, group_ids)
    ]
    actual = collect_sorted_rows(find_near_duplicate_groups(documents(spark, rows)))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_drop_near_duplicates_keeps_one_row_per_group(unusual_spark):
    text = prose(Random(2), 3_000)
    rows = [
        (5, text),
        (3, text + " more"),
        (None, text),
        (1, "twice"),
        (1, "twice"),
        (1, "other"),
    ]
    rows += [(None, "unnamed"), (None, "unnamed"), (8, None), (9, "")]
    docs_df = documents(unusual_spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "unnamed"),
        (1, "other"),
        (1, "twice"),
        (3, text + " more"),
        (8, None),
    ]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
