"""Joins that keep partitions balanced when join keys are skewed."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import computed
from tallyhouse.functions.text import quoted
from tallyhouse.sources.scratch import materialize

# Above _MAX_MEASURED_PARTITIONS, Spark reports average shuffle block sizes, which hide hot keys,
# unless it is configured to report the sizes of skewed blocks accurately.
_ACCURATE_SKEWED_BLOCKS_CONF = "spark.shuffle.accurateBlockSkewedFactor"
_MAX_MEASURED_PARTITIONS = 2_000
_BUCKETS_PER_PARTITION = 16


def join_dimension(
    rows: DataFrame, dimension_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a dimension with at most one row per key, splitting hot keys across tasks.

    Spark broadcasts the dimension if its measured size is small. Otherwise adaptive query execution
    (AQE) splits each skewed partition of `rows`, but only when both inputs come directly from a
    shuffle. A dimension has usually just been aggregated by its key, so Spark would reuse that
    partitioning, skip the split and send a hot key to one task. Also joining on the key's hash
    leaves the result unchanged and forces new shuffles that AQE can split.

    If AQE is disabled or cannot detect skew, hot keys are counted and salted instead, at the cost
    of an extra scan of the keys in `rows`. If `rows` itself requires a shuffle, it is materialized
    first so that chained lookups compute each step only once.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_keys = [quoted(name) for name in join_keys]
    right_keys = [f"_lookup_{index}" for index in range(len(join_keys))]
    dimension_df = dimension_df.withColumnsRenamed(
        dict(zip(join_keys, right_keys, strict=True))
    )
    left_hash = f"hash({', '.join(left_keys)})"
    right_hash = f"hash({', '.join(right_keys)})"
    if _can_use_aqe_skew_join(rows.sparkSession):
        join_conditions = [f"{left_hash} = {right_hash}"]
    else:
        rows, dimension_df = _salt_join_inputs(
            rows, left_hash, dimension_df, right_hash
        )
        join_conditions = ["_row_salt = _dimension_salt"]
    join_conditions += [
        f"{left} = {right}" for left, right in zip(left_keys, right_keys, strict=True)
    ]
    joined_df = rows.join(dimension_df, F.expr(" AND ".join(join_conditions)), how)
    return joined_df.drop(*right_keys, "_row_salt", "_dimension_salt")


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _can_use_aqe_skew_join(spark: SparkSession) -> bool:
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    is_enabled = all(spark.conf.get(key).lower() == "true" for key in conf_keys)
    has_accurate_block_sizes = (
        float(spark.sparkContext.getConf().get(_ACCURATE_SKEWED_BLOCKS_CONF, "-1")) > 0
    )
    return is_enabled and (
        has_accurate_block_sizes
        or _get_shuffle_partitions(spark) <= _MAX_MEASURED_PARTITIONS
    )


def _requires_shuffle(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().analyzed().toString()
    return bool(re.search(r"(?m)^\W*(Aggregate|Deduplicate|Join|Window)\b", plan))


def _salt_join_inputs(
    rows: DataFrame, row_hash: str, dimension_df: DataFrame, dimension_hash: str
) -> tuple[DataFrame, DataFrame]:
    """Salt both join inputs, giving each hash bucket one salt per partition's worth of its rows.

    A row's salt is derived from its partition ID, so identical rows are also distributed and task
    retries assign the same salt. Dimension rows are replicated for every salt.
    """
    if _requires_shuffle(rows):
        rows = materialize(rows)
    num_partitions = _get_shuffle_partitions(rows.sparkSession)
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    salt_count_sql = (
        f"INT(ceil(count / sum(count) OVER (PARTITION BY 0) * {num_partitions}))"
    )
    # Each hot bucket exceeds the average partition size, so there are fewer than num_partitions.
    hot_buckets_df = computed(
        rows.groupBy(F.expr(f"pmod({row_hash}, {num_buckets}) AS _bucket"))
        .count()
        .selectExpr("_bucket", f"{salt_count_sql} AS _salts")
        .filter("_salts > 1")
    )

    def with_salt(df: DataFrame, key_hash: str, salt_sql: str) -> DataFrame:
        bucket_condition = F.expr(f"pmod({key_hash}, {num_buckets}) = _bucket")
        joined_df = df.join(F.broadcast(hot_buckets_df), bucket_condition, "left")
        return joined_df.selectExpr("* EXCEPT (_bucket, _salts)", salt_sql)

    return (
        with_salt(rows, row_hash, "spark_partition_id() % nvl(_salts, 1) AS _row_salt"),
        with_salt(
            dimension_df,
            dimension_hash,
            "explode(sequence(0, nvl(_salts, 1) - 1)) AS _dimension_salt",
        ),
    )
