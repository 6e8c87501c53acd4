"""Run a corpus query over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyfold.llm import queries
from tallyfold.session import build_session
from tallyfold.storage.folders import write_table

QUERIES = (
    queries.quality_scores,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.personal_data,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.embedding_neighbours,
    queries.chat_perspectives,
    queries.url_verdicts,
    queries.archived_captures,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyfold.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        help_text = query.__doc__.replace("%", "%%")
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=help_text
        )
        subparser.add_argument("tables", help="the folder of input tables")
        subparser.add_argument(
            "output", help="where the result goes, replacing an earlier one"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    write_table(args.query(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
