"""Run one corpus query: ``python -m quarterbook.llm NAME --data DIR --output DIR``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quarterbook.llm.queries import QUERIES
from quarterbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="quarterbook.llm", description="Run one query over a corpus folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="the folder of corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(
        SparkSession.getActiveSession() or build_session(), options.data
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
