"""Lightweight models for imputing missing values and detecting anomalies.

Each model is fitted from statistics that Spark aggregates in one pass, so training neither iterates
over the data nor samples it. Results are rounded so they do not depend on summation order.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

MAX_CLASSES_PER_PASS = 500

_ROUNDING_DIGITS = 6
_MIN_VARIANCE = 1e-6
_RIDGE_PENALTY = 1e-4
# Bound on the exponent's magnitude that keeps exp() a positive, finite double.
_MAX_EXPONENT = 708
_WORD_OR_EMOJI = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def classify_gaussian_nb(
    train_df: DataFrame,
    df: DataFrame,
    label_col: str,
    features: Sequence[str],
    classes_per_pass: int = MAX_CLASSES_PER_PASS,
) -> DataFrame:
    """Predict a string label with Gaussian naive Bayes, adding `prediction` and `confidence`.

    Null features are ignored when scoring a row. Both outputs are null if there is no training
    data. Each pass scores a bounded number of classes and carries the best score forward, so any
    number of classes is supported.
    """
    classes = _fit_gaussian_nb(train_df, label_col, features).toLocalIterator()
    # `_mass` is the total likelihood of the classes scored so far, relative to the best class.
    scored_df = df.selectExpr(
        "*", "STRING(NULL) AS prediction", "DOUBLE('-inf') AS _score", "0D AS _mass"
    )
    for index, batch in enumerate(batched(classes, classes_per_pass)):
        scored_df = _score_classes(
            materialize(scored_df) if index else scored_df, batch, features
        )
    confidence_sql = f"round(try_divide(1, _mass), {_ROUNDING_DIGITS}) AS confidence"
    return scored_df.selectExpr("* EXCEPT (_score, _mass)", confidence_sql)


def _fit_gaussian_nb(
    train_df: DataFrame, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute the log prior and the feature means and variances for each class.

    Each class is smoothed with one pseudo-observation based on the global statistics, so a class
    with a single row still has a usable variance.
    """
    global_stats = train_df.selectExpr(
        *(f"struct(nvl(avg({name}), 0), nvl(var_pop({name}), 0))" for name in features)
    ).first()
    means, variances = [], []
    for name, (global_mean, global_variance) in zip(
        features, global_stats, strict=True
    ):
        count_sql = f"(count({name}) + 1)"
        sum_squares_sql = (
            f"nvl(var_pop({name}), 0) * count({name}) + {global_variance}D"
        )
        means.append(
            f"round((nvl(sum({name}), 0) + {global_mean}D) / {count_sql}, {_ROUNDING_DIGITS})"
        )
        variances.append(
            f"round(({sum_squares_sql}) / {count_sql}, {_ROUNDING_DIGITS}) + {_MIN_VARIANCE}D"
        )
    return (
        train_df.groupBy(F.col(label_col).alias("label"))
        .agg(
            F.expr("ln(count(*)) AS log_prior"),
            F.expr(f"array({', '.join(means)}) AS means"),
            F.expr(f"array({', '.join(variances)}) AS variances"),
        )
        .orderBy("label")
    )


def _score_classes(
    df: DataFrame, classes: Sequence[Row], features: Sequence[str]
) -> DataFrame:
    """Score a batch of classes and update each row's `prediction`, `_score` and `_mass`."""
    labels, *parameters = zip(*classes, strict=True)
    log_priors, means, variances = map(np.array, parameters)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.tile(log_priors, (len(batch), 1))
            for name, mean, variance in zip(
                features, means.T, variances.T, strict=True
            ):
                values = batch[name].to_numpy(zero_copy_only=False)[:, np.newaxis]
                scores -= (
                    np.nan_to_num((values - mean) ** 2 / variance + np.log(variance))
                    / 2
                )
            prev_best = batch["_score"].to_numpy()
            best = np.maximum(prev_best, scores.max(axis=1))
            top_labels = pa.array(labels).take(scores.argmax(axis=1))
            prev_mass = batch["_mass"].to_numpy() * np.exp(prev_best - best)
            updated = {
                "prediction": pc.if_else(
                    best > prev_best, top_labels, batch["prediction"]
                ),
                "_score": best,
                "_mass": prev_mass + np.exp(scores - best[:, np.newaxis]).sum(axis=1),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names} | updated
            )

    return df.mapInArrow(score_batches, df.schema.toNullable())


def predict_amount(
    train_df: DataFrame, df: DataFrame, amount_col: str, features: Sequence[str]
) -> DataFrame:
    """Add a `prediction` of a positive amount using ridge regression on its logarithm.

    The log transform limits the effect of occasional order-of-magnitude errors. Null features are
    imputed with the training mean. Predictions are positive and finite, or null if there is no
    training data.
    """
    train_stats = train_df.selectExpr(
        f"DOUBLE(min({amount_col})) AS _lowest",
        f"DOUBLE(max({amount_col})) AS _highest",
        *(f"nvl(avg({name}), 0) AS {name}" for name in features),
    ).first()
    min_amount, max_amount, *means = train_stats
    if min_amount == max_amount:
        return df.withColumn("prediction", F.lit(min_amount).cast("double"))
    fill_values = dict(
        zip(features, (round(mean, _ROUNDING_DIGITS) for mean in means), strict=True)
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(
        train_df.fillna(fill_values).selectExpr(f"ln({amount_col}) AS label", *features)
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(assembled_df)
    terms = [
        f"{weight:.{_ROUNDING_DIGITS}f}D * nvl({name}, {fill_values[name]}D)"
        for name, weight in zip(features, model.coefficients, strict=True)
    ]
    log_prediction_sql = (
        f"{model.intercept:.{_ROUNDING_DIGITS}f}D + {' + '.join(terms)}"
    )
    clamped_sql = (
        f"least(greatest({log_prediction_sql}, -{_MAX_EXPONENT}), {_MAX_EXPONENT})"
    )
    return df.selectExpr("*", f"exp({clamped_sql}) AS prediction")


def classify_text_nb(
    train_df: DataFrame, df: DataFrame, label_col: str, text_col: str
) -> DataFrame:
    """Replace `text_col` with the `probability` of a true label, using bag-of-words naive Bayes.

    The other columns of `df` must uniquely identify a row. Tokens are case-insensitive and counted
    once per document, and out-of-vocabulary tokens are ignored. The probability is null unless the
    training data contains both labels.
    """
    tokens_sql = (
        f"array_distinct(regexp_extract_all(lower({text_col}), r'{_WORD_OR_EMOJI}', 0))"
    )
    # Append an empty sentinel token to every document to get per-label document counts.
    counts_df = materialize(
        train_df.selectExpr(
            label_col, f"explode(array_append({tokens_sql}, '')) AS word"
        )
        .groupBy("word")
        .agg(
            F.count_if(label_col).alias("yes"),
            F.expr(f"count_if(NOT {label_col}) AS no"),
        )
    )
    pos_docs, neg_docs, pos_tokens, neg_tokens = counts_df.selectExpr(
        "sum(yes) FILTER (WHERE word = '')",
        "sum(no) FILTER (WHERE word = '')",
        "nvl(sum(yes + 1) FILTER (WHERE word <> ''), 1)",
        "nvl(sum(no + 1) FILTER (WHERE word <> ''), 1)",
    ).first()
    key_cols = [name for name in df.columns if name != text_col]
    if not pos_docs or not neg_docs:
        return df.selectExpr(*key_cols, "DOUBLE(NULL) AS probability")
    weights_df = counts_df.filter("word <> ''").selectExpr(
        "word",
        f"CAST(ln((yes + 1) / {pos_tokens}) - ln((no + 1) / {neg_tokens}) AS DECIMAL(8,6)) AS weight",
    )
    log_odds_sql = f"ln({pos_docs} / {neg_docs}) + nvl(sum(weight), 0)"
    return (
        join_dimension(
            df.selectExpr(*key_cols, f"explode_outer({tokens_sql}) AS word"),
            weights_df,
            "word",
        )
        .groupBy(*key_cols)
        .agg(F.expr(f"1 / (1 + exp(-({log_odds_sql}))) AS probability"))
    )
