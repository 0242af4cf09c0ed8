"""Run a corpus query on a folder of tables, and write its whole result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session

QUERIES = (
    queries.bpe_round_trip,
    queries.document_token_counts,
    queries.embedding_groups,
    queries.embedding_neighbours,
    queries.language_predictions,
    queries.packed_sequences,
    queries.page_texts,
    queries.secret_findings,
    queries.simhash_groups,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser("tallyhouse.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="%(choices)s"
    )
    parser.add_argument("data", help="the folder of tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](spark or build_session(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
