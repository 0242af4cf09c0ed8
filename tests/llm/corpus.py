"""Build small tables for testing the corpus operators. All text is synthetic."""

import hashlib
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key node root row row_ item label weight draw fold count size digest secrets secrets_rules"
    " secrets_document score prediction cell shard block copies component_id first"
).split() + ["a.b"]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and ignore."""
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra conflicting columns."""
    df = create_literal_df(spark, rows, "doc_id long, text string")
    return with_conflicting_columns(df).coalesce(2)


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    """Create a (vec_id, embedding) DataFrame with extra conflicting columns."""
    df = create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df).coalesce(2)


def prose(
    random: Random, words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate random text in which each word has one to three of the given syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(random.choices(parts, k=random.randint(1, 3))) for _ in range(words)
    )


def digest(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def compute_component_roots(
    node_count: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    roots, edges = list(range(node_count)), list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
