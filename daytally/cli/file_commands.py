"""Subcommands that read delivered CSV files and workbooks."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from daytally.cli import options
from daytally.cli.options import (
    add_command,
    path_options,
    print_row_counts,
    build_report,
    build_rules,
)
from daytally.jobs import (
    audit_report,
    checks,
    deliveries,
    loading,
    preparation,
    two_way_report,
)
from daytally.rules import RULES
from daytally.sinks.store import Store
from daytally.sources import tables
from daytally.sources.files import read_files, stream_files
from daytally.streaming.totals import ingest_ticket_files


def register(subparsers) -> None:
    """Register the file-based subcommands."""
    report_options = options.rules, options.saving
    workbook_inputs = "ledger", "registry", "platform", "till"

    parser = add_command(
        subparsers,
        two_way,
        path_options("tickets", "platform"),
        *report_options,
        options.strict
    )
    parser.add_argument(
        "--footer-rows", type=int, default=1, help="in each downloaded file"
    )
    add_command(
        subparsers,
        audit,
        path_options(*workbook_inputs),
        *report_options,
        options.strict,
        options.pairing
    )
    optional_paths = path_options(
        "tickets", "platform-csv", *workbook_inputs, required=False
    )
    add_command(subparsers, check, optional_paths, options.saving)
    add_command(subparsers, load, optional_paths)

    add_command(subparsers, consolidate, path_options("tickets"))
    parser = add_command(subparsers, clean, path_options("platform"))
    parser.add_argument("--text", default=RULES.name_noise, help="the text to delete")

    add_command(subparsers, load_tickets, path_options("tickets"), options.rules)
    parser = add_command(
        subparsers, load_ledger, path_options("ledger"), *report_options
    )
    parser.add_argument("--banner-rows", type=int, default=loading.LEDGER_BANNER_ROWS)
    add_command(
        subparsers, load_platform, path_options("platform", "registry"), *report_options
    )
    add_command(subparsers, load_till, path_options("till"), *report_options)
    parser = add_command(subparsers, watch, options.rules, options.every)
    parser.add_argument("folder")


def two_way(spark: SparkSession, args: Namespace) -> None:
    """Reconcile ticket files with the platform's raw or preprocessed exports."""
    outputs = two_way_report.from_folders(
        args.tickets,
        args.platform,
        build_report(spark, args),
        build_rules(args),
        footer_rows=args.footer_rows,
        strict=args.strict,
    )
    print_row_counts(**outputs)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit ledger, platform and till workbooks."""
    input_paths = args.ledger, args.registry, args.platform, args.till
    outputs = audit_report.run_from_folders(
        *input_paths,
        build_report(spark, args),
        build_rules(args),
        pairing=args.pairing,
        strict=args.strict
    )
    print_row_counts(**outputs)


def check(spark: SparkSession, args: Namespace) -> None:
    """Check that delivered files are readable, non-empty and have the required columns."""
    csv_files_df, workbook_files_df = (
        read_files(spark, with_empty=True, **paths) if paths else None
        for paths in _get_input_paths(args)
    )
    outputs = checks.check_files(
        csv_files_df, workbook_files_df, build_report(spark, args)
    )
    outputs["files"].groupBy("source", "kind", "status").count().show(100)
    print_row_counts(absent_inputs=outputs["absent_inputs"])


def load(spark: SparkSession, args: Namespace) -> None:
    """Load delivered files into the tables that the other commands read."""
    deliveries.load_folders(spark, args.output, *_get_input_paths(args))
    loaded_tables = {
        table.name: table.read(spark, args.output) for table in tables.DELIVERED_TABLES
    }
    unusable_df = Store(spark, args.output).read(deliveries.UNUSABLE_WORKBOOKS)
    print_row_counts(**loaded_tables, unusable_workbooks=unusable_df)


def _get_input_paths(args: Namespace) -> list[dict[str, Sequence[str]]]:
    """Return the CSV paths and the workbook paths, each keyed by file kind."""
    csv_paths = {"pos": args.tickets, "platform": args.platform_csv}
    workbook_paths = dict(
        ledger=args.ledger,
        registry=args.registry,
        platform=args.platform,
        pos=args.till,
    )
    return [
        {kind: paths for kind, paths in by_kind.items() if paths}
        for by_kind in (csv_paths, workbook_paths)
    ]


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Merge each store's ticket downloads into one CSV dataset."""
    print_row_counts(
        tickets=preparation.consolidate_folder(spark, args.tickets, args.output)
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Remove a substring from every cell of the platform's CSV exports."""
    print_row_counts(
        orders=preparation.clean_export(spark, args.platform, args.output, args.text)
    )


def load_tickets(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new ticket files into a table."""
    files_df = read_files(spark, pos=args.tickets)
    store = Store(spark, args.output)
    print_row_counts(tickets=loading.load_tickets(files_df, store, build_rules(args)))


def load_ledger(spark: SparkSession, args: Namespace) -> None:
    """Load ledger workbooks into a table."""
    files_df = read_files(spark, ledger=args.ledger)
    report = build_report(spark, args)
    print_row_counts(
        rows=loading.load_ledger(files_df, report, build_rules(args), args.banner_rows)
    )


def load_platform(spark: SparkSession, args: Namespace) -> None:
    """Load platform workbooks into a table, enriched with store numbers."""
    files_df = read_files(spark, platform=args.platform, registry=args.registry)
    print_row_counts(
        rows=loading.load_platform_orders(
            files_df, build_report(spark, args), build_rules(args)
        )
    )


def load_till(spark: SparkSession, args: Namespace) -> None:
    """Load till workbooks into a table."""
    files_df = read_files(spark, pos=args.till)
    print_row_counts(
        rows=loading.load_till_orders(
            files_df, build_report(spark, args), build_rules(args)
        )
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest ticket files as they land in a folder and keep channel totals up to date."""
    files_df = stream_files(spark, "pos", args.folder)
    store = Store(spark, args.output)
    ingest_ticket_files(
        files_df, store, build_rules(args), args.every
    ).awaitTermination()
