"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage and
`sf_dir` is the directory of tables its models are trained on. All stages but the last preserve the
input columns, including extra ones, and empty input produces empty output.

Texts are evaluated without truncation. Nulls in other columns never cause a row to be dropped: a
null doc_id sorts last among near-duplicates, and a null source never conflicts with another.
Duplicate rows are kept or dropped together until the third stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus."""
    model = queries.language_model(read_table(spark, sf_dir, "documents"))
    return docs.filter(model.accepts())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher.

    Null and empty texts score the same as a non-toxic vote. Without labels, all documents are kept.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(queries.toxicity_model(corpus, labels).accepts())


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest doc_id per near-duplicate group.

    Null and empty texts form one group.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and update n_chars, keeping every document.

    Null texts, empty texts and texts without secrets are unchanged.
    """
    return redact_secrets(docs, length="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences with no repeated source or text, returning one row per chunk.

    Texts longer than a sequence are split into chunks. A null or empty text gets a row with no bin.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
