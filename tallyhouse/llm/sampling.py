"""Deterministic, size-limited sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.sources.scratch import materialize

MAX_CLASSES = 1_000


def balanced_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Return a materialized, class-balanced sample of at most `max_rows` distinct rows.

    The input has `item` and `label` columns. Classes get equal quotas, and a rare class's unused
    quota is redistributed to the others. Rows are selected by `draw`, derived from a hash of the
    item, so the sample does not depend on partitioning or row order. `weight` is the number of
    input rows that a sampled row represents. Rows with a null item or label are dropped.
    """
    labelled = labelled.filter("label IS NOT NULL")
    class_counts = labelled.groupBy("label").agg(
        F.count("*").cast("double").alias("weight")
    )
    classes = class_counts.orderBy("weight", "label").take(MAX_CLASSES + 1)
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"There are more than {MAX_CLASSES} different labels")
    weights, remaining = [], max_rows
    for position, (label, size) in enumerate(classes):
        quota = min(size, remaining / (len(classes) - position))
        weights.append((label, size / quota))
        remaining -= quota
    sample = materialize(
        labelled.join(
            F.broadcast(
                create_literal_df(
                    class_counts.sparkSession, weights, class_counts.schema
                )
            ),
            "label",
        )
        .withColumn(
            "draw", F.expr("(xxhash64('sample', item) >>> 11) / pow(2, 53) * weight")
        )
        .filter("draw < 1 AND item IS NOT NULL")
        .distinct()
    )
    cutoff_row = sample.select("draw").orderBy("draw").offset(max_rows).first()
    return sample.filter(F.col("draw") < cutoff_row.draw) if cutoff_row else sample
