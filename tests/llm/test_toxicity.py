"""Block-max search returns the exact top k, and held-out predictions match their labels."""

from collections import Counter
from math import log, sqrt
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import queries
from tallyhouse.llm.block_max import BlockMaxIndex, SparseVector
from tallyhouse.llm.toxicity import fit_toxicity_model
from tallyhouse.sources.warehouse import read_table
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows

# Synthetic placeholders for toxic words.
TOXIC_WORDS = "grxbl zzwfq hjjxy qqbzw".split()


def rude(random: Random, words: int) -> str:
    return " ".join(
        [prose(random, words), *random.choices(TOXIC_WORDS, k=1 + words // 40)]
    )


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def texts():
    rng = Random(9)
    return [
        (prose if doc_id % 5 else rude)(rng, rng.randint(5, 150))
        for doc_id in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 1), (None, 1), (401, None), (402, 7), (9_999, 1)]
    return fit_toxicity_model(
        documents(spark, enumerate(texts)), create_labels_df(spark, labels)
    )


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 2**32), st.integers(1, 900), st.integers(1, 12))
def test_block_max_index_returns_exact_top_k_with_ties(seed, n_examples, k):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 4, (n_examples + 1, 20)) * (
        rng.random((n_examples + 1, 20)) < 0.15
    )
    query, *vectors = (
        SparseVector(np.flatnonzero(row), row[row > 0] * 1.0) for row in matrix
    )
    dot_products = matrix[1:] @ matrix[0]
    expected = [
        i for i in np.argsort(-dot_products, kind="stable")[:k] if dot_products[i]
    ]
    actual, scores = BlockMaxIndex(vectors, 20).nearest(query, k)
    assert (actual.tolist(), scores.tolist()) == (
        expected,
        dot_products[expected].tolist(),
    )


def test_classifies_unlabelled_texts(spark, texts, model):
    docs_df = documents(spark, list(enumerate(texts))[400:])
    assert collect_sorted_rows(docs_df.filter(~model.accepts()), "doc_id") == [
        (doc_id,) for doc_id in range(400, 600, 5)
    ]


def test_evidence_reports_exact_cosine_similarity_with_corpus_wide_idf(
    spark, texts, model
):
    def count_terms(text: str) -> Counter:
        words = text.split()
        stems = [
            t
            for t in model.terms
            if t[-1] == "*"
            for w in words
            if w.startswith(t[:-1])
        ]
        return Counter([word if word in model.terms else "" for word in words] + stems)

    doc_frequencies = Counter(term for text in texts for term in count_terms(text))

    def compute_normalized_tfidf(text: str) -> dict[str, float]:
        weights = {
            term: (1 + log(count))
            * (1 + log((1 + len(texts)) / (1 + doc_frequencies[term])))
            for term, count in count_terms(text).items()
        }
        norm = sqrt(sum(weight**2 for weight in weights.values()))
        return {term: weight / norm for term, weight in weights.items()}

    [[prediction]] = (
        documents(spark, [(500, texts[500])]).select(model.judge()).collect()
    )
    expected_cosines = [
        sum(
            weight * compute_normalized_tfidf(text).get(term, 0)
            for term, weight in compute_normalized_tfidf(texts[500]).items()
        )
        for text in texts[:400]
    ]
    assert len(prediction.evidence) == 10
    assert prediction.evidence[0].cosine == pytest.approx(max(expected_cosines))
    for example_id, cosine, is_toxic in prediction.evidence:
        assert (cosine, is_toxic) == (
            pytest.approx(expected_cosines[example_id]),
            example_id % 5 == 0,
        )


def test_terms_shared_with_non_toxic_texts_are_weighted_by_frequency(spark):
    rng = Random(12)
    shared_terms = [f"zq{letter}x" for letter in "abcdefgh"]
    term_counts = [8 if doc_id % 4 == 0 else rng.randint(0, 1) for doc_id in range(800)]
    # The filler has no rare words, which could spuriously correlate with a label.
    rows = [
        " ".join([prose(rng, 50, "ka lo"), *rng.choices(shared_terms, k=n)])
        for n in term_counts
    ]
    docs_df = documents(spark, enumerate(rows))
    model = fit_toxicity_model(
        docs_df,
        create_labels_df(
            spark, [(doc_id, term_counts[doc_id] // 8) for doc_id in range(600)]
        ),
    )
    rejected_df = docs_df.filter("doc_id >= 600").filter(~model.accepts())
    assert collect_sorted_rows(rejected_df, "doc_id") == [
        (doc_id,) for doc_id in range(600, 800, 4)
    ]


def test_toxic_near_duplicates_do_not_add_benign_words_to_vocabulary(spark, texts):
    rng = Random(13)
    benign_words = prose(rng, 600, "ba fu zo wi he yo").split()
    near_duplicates = [
        " ".join(
            [*(word for word in benign_words if rng.random() > 0.01), *TOXIC_WORDS * 4]
        )
        for _ in range(200)
    ]
    rows = [
        *enumerate(texts),
        (601, " ".join(benign_words[:100])),
        *enumerate(near_duplicates, 1_000),
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 1_000))
        for doc_id, _ in rows
        if not 400 <= doc_id < 1_000
    ]
    docs_df = documents(spark, rows)
    model = fit_toxicity_model(docs_df, create_labels_df(spark, labels))
    assert not set(model.terms) & set(benign_words)
    rejected_df = docs_df.filter("doc_id >= 400").filter(~model.accepts())
    toxic_ids = [*range(400, 600, 5), *range(1_000, 1_200)]
    assert collect_sorted_rows(rejected_df, "doc_id") == [
        (doc_id,) for doc_id in toxic_ids
    ]


def test_rare_toxic_terms_remain_predictive_among_thousands_of_boilerplate_terms(spark):
    rng = Random(14)
    # Synthetic passages of 3,000 distinct words, each more frequent in toxic examples than any toxic term.
    passages = [
        " ".join(f"w{i}" for i in range(start, 3_000, 30)) for start in range(30)
    ]
    toxic_terms = [f"zq{letter}x" for letter in "abcdefghijklmnopqrst"]
    rows = [prose(rng, 30, "ka lo") for _ in range(1_040)]
    for doc_id in range(300):
        rows[doc_id] = " ".join(
            [rows[doc_id], toxic_terms[doc_id % 20], *rng.sample(passages, 4)]
        )
    for doc_id, term in enumerate(toxic_terms, 1_000):
        rows[doc_id] += f" {term}"
    docs_df = documents(spark, enumerate(rows))
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < 300)) for doc_id in range(1_000)]
    )
    model = fit_toxicity_model(docs_df, labels_df)
    rejected_df = docs_df.filter("doc_id >= 1000").filter(~model.accepts())
    assert collect_sorted_rows(rejected_df, "doc_id") == [
        (doc_id,) for doc_id in range(1_000, 1_020)
    ]
    assert set(model.terms) >= {*toxic_terms, *" ".join(passages).split()}


def test_scores_edge_case_texts_without_truncating_long_texts(spark, model):
    long_text = prose(Random(10), 400_000)
    rows = [None, "", "?! ...", long_text, f"{long_text} {'GRXBL, zzwfq! ' * 20}"]
    predictions = collect_sorted_rows(
        documents(spark, enumerate(rows)).select("doc_id", model.judge())
    )
    assert [round(prediction["score"]) for _, prediction in predictions] == [
        0,
        0,
        0,
        0,
        1,
    ]
    assert [bool(prediction["evidence"]) for _, prediction in predictions] == [
        False
    ] * 3 + [True] * 2


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    docs_df = documents(
        spark, [(1, "some text"), (1, "some text"), (2, None), (None, "more")]
    )
    score = fit_toxicity_model(docs_df, create_labels_df(spark, labels)).judge()[
        "score"
    ]
    assert collect_sorted_rows(docs_df.select(score)) == [(0.0,)] * 4


def test_toxicity_scores_query_classifies_held_out_documents_without_label_leakage(
    spark, data_dir
):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores_df = queries.toxicity_scores(spark, data_dir)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    [(_, false_positive_rate), (_, recall)] = collect_sorted_rows(
        held_out_df.groupBy("toxic").avg("predicted")
    )
    assert false_positive_rate <= 0.02 and recall >= 0.75

    flipped_label = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    refit_score = queries.toxicity_model(
        docs_df, labels_df.withColumn("toxic", flipped_label)
    ).judge()["score"]
    assert collect_sorted_rows(
        docs_df.select("doc_id", refit_score)
    ) == collect_sorted_rows(scores_df, "doc_id", "score")
