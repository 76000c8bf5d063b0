"""Command-line interface with one subcommand per job, plus one that runs any named query."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from daytally.cli import file_commands, table_commands
from daytally.errors import InputError
from daytally.queries import get_catalog
from daytally.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On invalid input, print the error and return exit code 2."""
    parser = argparse.ArgumentParser(
        prog="daytally", description="Reconcile sales on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    file_commands.register(subparsers)
    table_commands.register(subparsers)
    subparsers.add_parser("list", help="Describe the named queries.")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query_fn in get_catalog().items():
            print(f"{name}: {query_fn.__doc__}")
        return 0
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except InputError as error:
        print(f"daytally: {error}", file=sys.stderr)
        return 2
    return 0
