"""Run a corpus query on a data folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from guestlist.llm.queries import QUERIES
from guestlist.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its result to a new Parquet directory, or show the first rows."""
    parser = argparse.ArgumentParser(prog="guestlist.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result; without it the first rows are shown",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(
        SparkSession.getActiveSession() or build_session(), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
