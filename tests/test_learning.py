"""Evaluate the ML models on held-out rows. The small example datasets are synthetic."""

import math
from collections import Counter
from statistics import fmean, median

import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.functions.lineage import loaded_before
from tallyhouse.functions.parsing import DOUBLE
from tallyhouse.marketplace.schema import BASELINE_END, current
from tallyhouse.operators.learning import (
    classify_gaussian_nb,
    classify_text_nb,
    predict_amount,
)
from tallyhouse.plans import plausibility
from tallyhouse.sources.warehouse import read_raw
from tests.support import (
    assert_same_rows,
    get_load_time,
    collect_sorted_rows,
    write_tables,
)

MODELS = [
    plausibility.product_category_imputation,
    plausibility.freight_anomaly_model,
    plausibility.review_score_mismatch,
]


def read_training_rows(spark, input_dir, table, column):
    df = current(read_raw(spark, input_dir, table), table, column, "_loaded_at")
    return df.filter(loaded_before(BASELINE_END))


def test_category_imputation_beats_majority_class_baseline(spark, data_dir):
    train_df = read_training_rows(spark, data_dir, "products", "product_category_name")
    [((majority_class,), _)] = Counter(
        collect_sorted_rows(train_df, "product_category_name")
    ).most_common(1)
    predictions = plausibility.product_category_imputation(spark, data_dir).collect()
    labeled_rows = [row for row in predictions if row.known_category]

    accuracy = fmean(
        row.predicted_category == row.known_category for row in labeled_rows
    )
    assert (
        accuracy
        > fmean(row.known_category == majority_class for row in labeled_rows) + 0.2
    )
    assert all(0 < row.confidence <= 1 for row in predictions)


def test_freight_model_beats_median_baseline(spark, data_dir):
    train_df = read_training_rows(spark, data_dir, "order_items", "freight_value")
    freight_rows = collect_sorted_rows(
        train_df.select(DOUBLE.parse("freight_value")).toDF("f").filter("f > 0")
    )
    median_freight = median(freight for (freight,) in freight_rows)
    items = plausibility.freight_anomaly_model(spark, data_dir).collect()

    median_abs_error = median(
        abs(float(item.freight_value) - item.expected_freight) for item in items
    )
    assert median_abs_error < 0.5 * median(
        abs(float(item.freight_value) - median_freight) for item in items
    )
    assert 0 < fmean(item.suspicious for item in items) < 0.02


def test_sentiment_model_ranks_negative_reviews_above_positive(spark, data_dir):
    reviews = plausibility.review_score_mismatch(spark, data_dir).collect()
    low_score_probs = [
        row.negative_probability for row in reviews if row.review_score <= 2
    ]
    high_score_probs = [
        row.negative_probability for row in reviews if row.review_score >= 4
    ]

    assert (
        fmean(
            p_low > p_high for p_low in low_score_probs for p_high in high_score_probs
        )
        > 0.85
    )
    expected_mismatches = sum(p < 0.1 for p in low_score_probs) + sum(
        p > 0.9 for p in high_score_probs
    )
    assert sum(row.mismatch for row in reviews) == expected_mismatches > 0


@pytest.mark.parametrize("model", MODELS)
def test_predictions_on_dirty_data_are_independent_of_partitioning(
    spark, unusual_spark, dirty_dir, model
):
    results = collect_sorted_rows(model(spark, dirty_dir))
    assert results and all(None not in row[-2:] for row in results)
    assert results == collect_sorted_rows(model(unusual_spark, dirty_dir))


@pytest.mark.parametrize("model", MODELS)
def test_predictions_are_null_without_training_data(spark, tmp_path, model):
    holdout_row = {"_loaded_at": get_load_time(300), "order_id": "o"}
    input_dir = write_tables(
        tmp_path,
        products=[holdout_row | {"product_id": "p"}],
        order_items=[holdout_row | {"order_item_id": "1", "freight_value": "5"}],
        order_reviews=[
            holdout_row
            | {"review_id": "r", "review_score": "1", "review_comment_message": "?"}
        ],
    )
    assert [row[-2:] for row in collect_sorted_rows(model(spark, input_dir))] == [
        (None, None)
    ]


def test_batched_class_scoring_matches_unbatched(spark):
    examples = [
        (f"it's {label}", label * 10.0 + i % 3) for label in range(5) for i in range(60)
    ]
    train_df = create_literal_df(
        spark, [*examples, ("it's 4", None)], "kind STRING, size DOUBLE"
    )
    test_df = create_literal_df(spark, [(1.0,), (31.0,), (None,)], "size DOUBLE")

    unbatched_df = classify_gaussian_nb(train_df, test_df, "kind", ["size"])
    predictions = collect_sorted_rows(unbatched_df, "size", "prediction")
    assert predictions == [(None, "it's 4"), (1, "it's 0"), (31, "it's 3")]
    assert_same_rows(
        classify_gaussian_nb(train_df, test_df, "kind", ["size"], 2), unbatched_df
    )


def test_predicted_amounts_extrapolate_and_stay_finite(spark):
    examples = [(float(x), None, math.exp(x)) for x in range(5)]
    train_df = create_literal_df(
        spark, examples, "x DOUBLE, unknown DOUBLE, amount DOUBLE"
    )
    cases = [(None, 1.0), (3.0, None), (30.0, None), (1e9, None), (-1e9, None)]
    test_df = create_literal_df(spark, cases, "x DOUBLE, unknown DOUBLE")
    predictions = collect_sorted_rows(
        predict_amount(train_df, test_df, "amount", ["x", "unknown"]), "prediction"
    )
    min_log, *middle_logs, max_log = (math.log(amount) for (amount,) in predictions)
    assert middle_logs == pytest.approx([2, 3, 30], abs=0.01)
    assert math.isfinite(min_log) and math.isfinite(max_log)


def test_text_classifier_ignores_case_and_token_position(spark):
    examples = [(True, "péssimo produto"), (False, "ótimo produto")] * 20
    train_df = create_literal_df(spark, examples, "bad BOOLEAN, text STRING")
    texts = ["nada " * 5000 + "PÉSSIMO!", "Ótimo", "nunca visto", "..."]
    test_df = create_literal_df(spark, enumerate(texts), "id INT, text STRING")
    probs = dict(
        collect_sorted_rows(classify_text_nb(train_df, test_df, "bad", "text"))
    )
    assert probs[0] > 0.9 and probs[1] < 0.1 and probs[2] == probs[3] == 0.5
