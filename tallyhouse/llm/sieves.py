"""Bloom filter joins that apply per-key results to full-text rows with minimal shuffling.

A table of keys quickly becomes too large to broadcast, and a plain join then shuffles every text.
Instead, the keys are aggregated into a Bloom filter of at most `MAX_WORDS` 64-bit words, which is
broadcast. Rows that the filter rejects skip the shuffle, and only the rest are joined. A Bloom
filter has no false negatives, so results are exact even when it is saturated. Beyond about ten
million keys, the rising false positive rate reduces the savings until all rows are joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted
from tallyhouse.llm.columns import get_unused_column_name, named
from tallyhouse.operators.joins import join_dimension

MAX_WORDS = 1 << 20

_TARGET_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 64


def sparse_left_join(
    df: DataFrame, dimension: DataFrame, on: str, max_words: int = MAX_WORDS
) -> DataFrame:
    """Left-join `df` to a materialized `dimension` that matches only a few of its keys."""
    if _is_auto_broadcast(dimension):
        return join_dimension(df, dimension, on)
    candidates, unmatched = _split_by_bloom_filter(df, dimension, on, max_words)
    return join_dimension(candidates, dimension, on).unionByName(
        unmatched, allowMissingColumns=True
    )


def deduplicate_selected_keys(
    df: DataFrame, key_stats: DataFrame, on: str, max_words: int = MAX_WORDS
) -> DataFrame:
    """Return one arbitrary row for each selected key.

    `key_stats` is a materialized table with one row per key in `df` and no null keys. `wanted`
    marks the selected keys and `copies` is the key's row count. Duplicates are combined map-side,
    before the shuffle.
    """
    selected_keys = key_stats.filter("wanted").select(named(on))
    candidates, passthrough = _split_by_bloom_filter(
        df, key_stats.filter("copies > 1 OR NOT wanted"), on, max_words
    )
    candidates, _ = _split_by_bloom_filter(candidates, selected_keys, on, max_words)
    return passthrough.unionByName(
        candidates.dropDuplicates([on]).join(selected_keys, on, "left_semi")
    )


def _is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark auto-broadcasts `df`, in which case a Bloom filter only adds a scan."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)) <= conf.autoBroadcastJoinThreshold()


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: str, max_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key might be in `keys` and rows whose key definitely is not."""
    num_keys = keys.count()
    if not num_keys:
        return df.limit(0), df
    if num_keys > max_words * _MAX_KEYS_PER_WORD:
        return df, df.limit(0)
    hash_sql = f"xxhash64({quoted(on)})"
    num_words = min(max_words, num_keys // _TARGET_KEYS_PER_WORD + 1)
    # The low 18 bits of the hash select three bits within a word; the rest select the word.
    mask = " | ".join(
        f"(1L << int(({hash_sql} >>> {shift}) & 63))" for shift in (0, 6, 12)
    )
    word_index = F.expr(f"({hash_sql} >>> 18) % {num_words}")
    word_col = get_unused_column_name(df, "word")
    bits_col = get_unused_column_name(df, "bits")
    bloom_filter = keys.groupBy(word_index.alias(word_col)).agg(
        F.expr(f"bit_or({mask}) AS {bits_col}")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col(word_col), "left")
    might_contain = F.expr(f"(({mask}) & ~nvl({bits_col}, 0L)) = 0")
    return probed.filter(might_contain).drop(word_col, bits_col), probed.filter(
        ~might_contain
    ).drop(word_col, bits_col)
