"""Shared command-line options and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace
from decimal import Decimal
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from daytally.jobs.audit_report import PairingStrategy
from daytally.rules import RULES, Rules, Tolerance
from daytally.sinks.report import FileFormat, Report

CommandHandler = Callable[[SparkSession, Namespace], None]
OptionsBuilder = Callable[[ArgumentParser], None]


def add_command(
    subparsers, handler: CommandHandler, *option_builders: OptionsBuilder
) -> ArgumentParser:
    """Add a subcommand with a required ``--output``, using the handler's name and docstring."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for add_options in option_builders:
        add_options(parser)
    parser.add_argument("--output", required=True, metavar="FOLDER")
    return parser


def path_options(*names: str, required: bool = True) -> OptionsBuilder:
    """Return a builder that adds one option per name, each taking one or more files or folders."""

    def add_options(parser: ArgumentParser) -> None:
        for name in names:
            parser.add_argument(
                f"--{name}", nargs="+", required=required, metavar="PATH"
            )

    return add_options


def data_dir(parser: ArgumentParser) -> None:
    """Add ``--tables``, the directory that holds the loaded tables."""
    parser.add_argument(
        "--tables", required=True, metavar="FOLDER", help="the loaded tables"
    )


def strict(parser: ArgumentParser) -> None:
    """Add ``--strict``, which fails the run on an unparseable value."""
    parser.add_argument(
        "--strict", action="store_true", help="stop on an unreadable figure"
    )


def pairing(parser: ArgumentParser) -> None:
    """Add ``--pairing``, which selects the audit's pairing strategy."""
    parser.add_argument(
        "--pairing", choices=get_args(PairingStrategy), default="amount"
    )


def every(parser: ArgumentParser) -> None:
    """Add ``--every``, the trigger interval. Without it, a stream stops once it has caught up."""
    parser.add_argument(
        "--every", help="a pause such as '1 minute'; else stop when caught up"
    )


def saving(parser: ArgumentParser) -> None:
    """Add the output options used by :func:`build_report`."""
    parser.add_argument("--format", choices=get_args(FileFormat), default="parquet")
    parser.add_argument(
        "--original-labels", action="store_true", help="use the auditors' headers"
    )
    parser.add_argument(
        "--original-names", action="store_true", help="use their sheet names"
    )


def build_report(spark: SparkSession, args: Namespace) -> Report:
    """Build the report writer from the output options."""
    return Report(
        spark, args.output, args.format, args.original_labels, args.original_names
    )


def rules(parser: ArgumentParser) -> None:
    """Add the business rule options used by :func:`build_rules`."""
    parser.add_argument(
        "--channel", default=RULES.channel, help="the delivery channel's name"
    )
    parser.add_argument(
        "--date-layouts", nargs="+", default=RULES.date_layouts, metavar="LAYOUT"
    )
    parser.add_argument(
        "--tolerance", nargs=2, type=Decimal, default=(), metavar=("LOW", "HIGH")
    )


def build_rules(args: Namespace) -> Rules:
    """Return the default business rules with command-line overrides applied."""
    return replace(
        RULES,
        channel=args.channel,
        date_layouts=tuple(args.date_layouts),
        tolerance=Tolerance(*args.tolerance),
    )


def print_row_counts(**outputs: DataFrame) -> None:
    """Print the name and row count of each output."""
    for name, df in outputs.items():
        print(f"{name}: {df.count()} rows")
