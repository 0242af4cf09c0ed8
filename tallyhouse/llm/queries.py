"""Queries that run each corpus operator with production settings on a directory of tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html). Tokenizer files are loaded from
`tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.columns import limit_arrow_batch_size, sanitize_text
from tallyhouse.llm.embedding_dedup import find_embedding_duplicates
from tallyhouse.llm.html_extraction import default_extractor
from tallyhouse.llm.language import LanguageModel, fit_language_model
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.packing import pack_sequences
from tallyhouse.llm.secret_scan import BASE_RULES, find_secrets
from tallyhouse.llm.simhash import (
    group_fingerprints,
    find_near_duplicate_groups,
    simhash,
)
from tallyhouse.llm.token_counts import TokenCounter, count_tokens
from tallyhouse.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity_model
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import read_table

CONTEXT_TOKENS = 2_048
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Holdout sets: documents whose labels are excluded from training and reserved for evaluation.
_TOXICITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 <=> 1"
_LANGUAGE_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 <=> 2"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve the path of a tokenizer file."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR to the folder with {name}"
        )
    return os.path.join(directory, name)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the training split (two thirds of the documents)."""
    return fit_toxicity_model(docs, labels.filter(f"NOT ({_TOXICITY_HOLDOUT_FILTER})"))


def language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language classifier on the training split (three quarters of the documents)."""
    return fit_language_model(docs.filter(f"NOT ({_LANGUAGE_HOLDOUT_FILTER})"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into context windows by token count.

    A duplicate cluster is a SimHash group of exact and near duplicates. Its ID is its minimum
    fingerprint, so null or duplicate doc_ids cannot split or merge clusters.
    """
    counter = TokenCounter(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    text = sanitize_text("text")
    doc_stats = docs.select(
        simhash().alias("node"),
        "doc_id",
        "source",
        counter.count(text).alias("n_tokens"),
    )
    with limit_arrow_batch_size(docs.sparkSession):
        doc_stats = materialize(doc_stats)
    fingerprints = doc_stats.select(F.struct(*doc_stats.columns).alias("key"), "node")
    clustered = group_fingerprints(fingerprints).selectExpr(
        "key.*", "component_id.node AS cluster_id"
    )
    return pack_sequences(clustered, CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label (score >= 0.7) and evidence."""
    docs = read_table(spark, data_dir, "documents")
    prediction = toxicity_model(docs, read_table(spark, data_dir, "labels")).judge()
    return docs.select("doc_id", prediction.alias("verdict")).selectExpr(
        "doc_id",
        f"{_TOXICITY_HOLDOUT_FILTER} AS held_out",
        "verdict.score",
        f"int(verdict.score >= {THRESHOLD}D) AS predicted",
        "verdict.evidence",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's placement; no sequence repeats a source or duplicate cluster."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vec_id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum doc_id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule, a digest of those spans, and all spans."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    text = default_extractor(spark).main_text().alias("text")
    texts = read_table(spark, data_dir, "pages").select("page_id", "url", text)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    Pass a persistent `cache_dir` so that later runs only tokenize new texts.
    """
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path, cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches (cosine >= 0.95), duplicate group, and whether it is kept."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language (`und` if it has no letters) and score."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", language_model(docs).predict().alias("prediction")
    ).selectExpr(
        "doc_id",
        f"{_LANGUAGE_HOLDOUT_FILTER} AS held_out",
        "prediction.lang AS lang_pred",
        "prediction.score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token IDs and decoded text."""
    codec = BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.round_trip().alias("trip")).selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "sha2(array_join(CAST(trip.ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )
