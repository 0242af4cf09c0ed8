"""Test the string kernel against its definition, and language identification on held-out texts."""

from math import sqrt
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import queries
from tallyhouse.llm.language import Landmarks, fit_language_model, gram_set
from tallyhouse.llm.sampling import balanced_sample
from tallyhouse.sources.warehouse import read_table
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ak ol im en us", "cc": "tré çà vû ka lo"}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(7)
    languages = ["aa"] * 400 + ["bb"] * 60 + ["cc"] * 12
    rows = [
        (prose(rng, rng.randint(3, 80), SYLLABLES[lang]), lang) for lang in languages
    ]
    rows += [(None, "dd"), ("123", "ee"), ("unlabelled", None), *[rows[0]] * 100]
    training_df = with_conflicting_columns(
        create_literal_df(spark, rows, "text string, lang string")
    )
    return fit_language_model(training_df, max_examples=150, landmarks=30)


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = [prose(Random(seed), 1 + seed % 9) for seed in range(70)]
    ngrams = [
        {
            f" {text} "[i : i + size]
            for size in range(1, 5)
            for i in range(len(text) + 3 - size)
        }
        for text in texts
    ]
    expected = [
        [len(a & b) / sqrt(len(a) * len(b)) for b in ngrams[:9]] for a in ngrams
    ]
    gram_sets = list(map(gram_set, texts))
    assert np.allclose(Landmarks(gram_sets[:9]).kernel(gram_sets), expected)


def test_model_learns_rare_languages_and_does_not_truncate_text(spark, model):
    rng = Random(8)
    texts = {lang: prose(rng, 12, syllables) for lang, syllables in SYLLABLES.items()}
    rows = [*texts.values(), texts["cc"].upper(), "1 " * 1_500_000 + texts["bb"]]
    predictions_df = documents(spark, enumerate(rows)).select(
        "doc_id", model.predict()["lang"]
    )
    assert model.languages == ("aa", "bb", "cc")
    assert collect_sorted_rows(predictions_df) == list(
        enumerate(["aa", "bb", "cc", "cc", "bb"])
    )


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_rejected(
    spark, model
):
    texts = [
        None,
        "",
        " 12 ½ !? 😀",
        "совсем другой язык без общих букв",
        "kalo mine sukami",
    ]
    docs_df = documents(spark, enumerate(texts))
    predictions = [
        row[1] for row in collect_sorted_rows(docs_df.select("doc_id", model.predict()))
    ]
    assert predictions[:3] == [{"lang": "und", "score": 0.0}] * 3
    assert collect_sorted_rows(docs_df.filter(model.accepts()), "doc_id") == [(4,)]


def test_model_without_training_examples_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "some text")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    prediction = fit_language_model(docs_df).predict()
    assert collect_sorted_rows(docs_df.select(prediction)) == [
        ({"lang": "und", "score": 0.0},)
    ]
    assert docs_df.limit(0).select(prediction).collect() == []


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr(
        "id AS item", "IF(id < 20, 'rare', 'common') AS label"
    )
    sample = collect_sorted_rows(balanced_sample(df, 200), "label", "item")
    assert 150 < len(sample) <= 200
    assert sum(label == "rare" for label, _ in sample) >= 17
    assert (
        collect_sorted_rows(balanced_sample(df.repartition(3), 200), "label", "item")
        == sample
    )


def test_language_query_is_accurate_on_held_out_documents(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = queries.language_predictions(spark, data_dir).join(
        docs_df, "doc_id"
    )
    metrics = predictions_df.selectExpr(
        "count(*)",
        "avg(int(lang = lang_pred)) FILTER (WHERE held_out)",
        "every(score BETWEEN 0 AND 1 AND held_out = (crc32(string(doc_id)) % 4 = 2))",
    ).first()
    assert tuple(metrics) == (docs_df.count(), pytest.approx(1, abs=0.01), True)
