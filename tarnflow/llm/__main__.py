"""Run a ready-made corpus query, and show or store its result."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getmembers, isfunction

from pyspark.sql import SparkSession

from tarnflow.llm import queries
from tarnflow.session import build_session
from tarnflow.sources.writers import replace_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m tarnflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in getmembers(queries, isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--data", required=True, metavar="PATH", help="the input tables"
            )
            subparser.add_argument(
                "--output", metavar="PATH", help="store the result here"
            )
    args = parser.parse_args(argv)
    result_df = args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.output:
        replace_table(result_df, args.output)
    else:
        result_df.show(truncate=80)


if __name__ == "__main__":
    main()
