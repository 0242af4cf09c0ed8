"""Token counting with a persistent cache, so the same content is never encoded twice.

The cache is a Parquet table of (digest, n_tokens), with one folder per tokenizer version. Texts
are hashed and joined to it by digest. One row per missing digest is encoded, and the new counts
are appended. Those rows are selected by filtering, so texts are encoded where they are read.
"""

import hashlib
import json
from collections.abc import Callable, Sized
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.columns import (
    map_to_longs,
    named,
    lengths_to_offsets,
    sanitize_text,
)
from tallyhouse.llm.sieves import deduplicate_selected_keys
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.filesystem import ensure_folder, escape_glob
from tallyhouse.sources.scratch import materialize, create_scratch_folder

# Fits about a million typical words. In scripts without spaces, a word can be a whole text.
_MAX_CACHE_BYTES = 88 << 20
_WORD_OVERHEAD = 80
# Part of every tokenizer version. It must change whenever `TokenCounter.normalised` does.
_NORMALISATION = "spaces-and-ascii-case"

# Normalizers that treat each word the same regardless of its position, and pre-tokenizers that
# drop all whitespace between words.
_PER_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class TokenCounter:
    """Counts tokens exactly as the tokenizer's library does, without adding special tokens.

    `.model` files are loaded with sentencepiece and all others with tokenizers. The file is read
    at construction and serialized with the counter, so executors do not need their own copy.
    """

    def __init__(self, path: str) -> None:
        self._content = Path(path).read_bytes()
        self._library = (
            "sentencepiece" if Path(path).suffix == ".model" else "tokenizers"
        )
        config = json.loads(self._content) if self._library == "tokenizers" else {}
        normalizers = _steps(config.get("normalizer"), "normalizers")
        first, *rest = _steps(config.get("pre_tokenizer"), "pretokenizers") or [None]
        self._specials = [token["content"] for token in config.get("added_tokens", [])]
        self._by_word = (
            first in _WHITESPACE_PRE_TOKENIZERS
            and all(
                step["type"] == "ByteLevel" and not step["add_prefix_space"]
                for step in rest
            )
            and all(step in _PER_WORD_NORMALIZERS for step in normalizers)
            and all(
                token.split() == [token] and not token.isalpha()
                for token in self._specials
            )
        )
        self._ignores_case = {"type": "Lowercase"} in normalizers
        self._word_counts: dict[bytes, int] = {}
        self._room = _MAX_CACHE_BYTES

    @property
    def version(self) -> str:
        """A hash of everything a cached count depends on other than the text."""
        prefix = f"{self._library} {version(self._library)} {_NORMALISATION} ".encode()
        return hashlib.sha256(prefix + self._content).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Normalize the text in ways that cannot change its count under this tokenizer.

        Collapses ASCII whitespace if the tokenizer drops it. Also lowercases ASCII texts if the
        tokenizer does, unless that could create or remove a special token.
        """
        if not self._by_word:
            return text
        if self._ignores_case:
            can_lowercase = F.octet_length(text) == F.length(text)
            for special_token in self._specials:
                can_lowercase &= ~F.lower(text).contains(special_token.lower())
            text = F.when(can_lowercase, F.lower(text)).otherwise(text)
        return F.trim(F.regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " "))

    def count(self, text: Column) -> Column:
        """Count the tokens in each text, bypassing the persistent cache. Texts must be non-null."""
        counter_bc = SparkSession.active().sparkContext.broadcast(self)
        return map_to_longs(text, lambda texts: counter_bc.value._count_batch(texts))

    @cached_property
    def _encode(self) -> Callable[[str], Sized]:
        if self._library == "sentencepiece":
            return SentencePieceProcessor(model_proto=self._content).encode
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize = tokenizer.model.tokenize

        def encode(text: str) -> Sized:
            # Fast path: preprocessing can only change the case of a run of ASCII letters.
            if self._by_word and text.isascii() and text.isalpha():
                return tokenize(text.lower() if self._ignores_case else text)
            return tokenizer.encode(text, add_special_tokens=False)

        return encode

    def _count_batch(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in a batch of texts.

        If counts are additive over words, each worker caches them per word until its cache is full.
        """
        encode, cache = self._encode, self._word_counts
        if not self._by_word:
            return pa.array(
                [len(encode(text)) for text in texts.to_pylist()], pa.int64()
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        counts = []
        for word in words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False):
            if (n_tokens := cache.get(word)) is None:
                n_tokens = len(encode(word.decode()))
                if (entry_bytes := len(word) + _WORD_OVERHEAD) <= self._room:
                    cache[word] = n_tokens
                    self._room -= entry_bytes
            counts.append(n_tokens)
        offsets = lengths_to_offsets(
            np.array(counts, np.int64)[words.indices.to_numpy()]
        )
        return pa.array(
            np.diff(offsets[lengths_to_offsets(word_lists.value_lengths().to_numpy())])
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, `n_bytes` in UTF-8 and `n_tokens`, counted over the full text.

    Null text is treated as empty. Duplicate rows and rows with null or duplicate keys are all
    preserved. Without `cache_dir`, the cache starts empty and lasts until the application ends.
    The cache stays correct if a run is interrupted or two runs append the same digest.
    """
    spark = docs.sparkSession
    counter = TokenCounter(tokenizer_path)
    folder = f"{cache_dir or create_scratch_folder(spark, 'token-counts')}/tokenizer={counter.version}"
    ensure_folder(spark, folder)

    def read_cache() -> DataFrame:
        return spark.read.schema("digest binary, n_tokens long").parquet(
            escape_glob(folder)
        )

    digest = F.unhex(F.sha2(counter.normalised(F.col("text")), 256)).alias("digest")
    texts = docs.select(named(key).alias("key"), sanitize_text(text).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("key", "text"))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(texts.select("key", "row", n_bytes, digest))

    # Look up texts by row hash rather than by digest, so duplicate texts do not skew a partition.
    first_rows = digests.groupBy("digest").agg(F.min("row").alias("row"))
    misses = first_rows.join(read_cache(), "digest", "left_anti").selectExpr(
        "row", "true AS missing"
    )
    row_selection = materialize(
        misses.union(digests.selectExpr("row", "false"))
        .groupBy("row")
        .agg(
            F.expr("bool_or(missing) AS wanted"),
            F.expr("count_if(NOT missing) AS copies"),
        )
    )
    if not row_selection.filter("wanted").isEmpty():
        uncached = deduplicate_selected_keys(
            texts.select("row", "text"), row_selection, "row"
        )
        new_counts = uncached.select(
            digest, counter.count(F.col("text")).alias("n_tokens")
        )
        new_counts.write.mode("append").parquet(folder)

    counts = read_cache().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return join_dimension(digests, counts, "digest").select(
        F.col("key").alias(key), "n_bytes", "n_tokens"
    )


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
