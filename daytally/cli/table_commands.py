"""Subcommands that read the loaded tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from daytally.cli import options
from daytally.cli.options import (
    add_command,
    print_row_counts,
    build_report,
    build_rules,
)
from daytally.jobs import (
    audit_report,
    checks,
    incremental,
    transactions,
    two_way_report,
)
from daytally.queries import get_catalog
from daytally.sheets import LABELS_BY_QUERY
from daytally.sinks.report import Sheet
from daytally.sinks.store import Store
from daytally.sources.exports import Exports
from daytally.streaming.catalog import STREAMS


def register(subparsers) -> None:
    """Register the table-based subcommands."""
    common_options = options.data_dir, options.rules
    add_command(
        subparsers, two_way_tables, *common_options, options.saving, options.strict
    )
    add_command(
        subparsers,
        audit_tables,
        *common_options,
        options.saving,
        options.strict,
        options.pairing
    )
    add_command(subparsers, review_lines, *common_options, options.saving)
    add_command(subparsers, quarantine, *common_options, options.saving, options.strict)

    for handler in (store_transactions, upsert_orders, extend_history):
        add_command(subparsers, handler, *common_options)
    parser = add_command(subparsers, refresh_summary, *common_options)
    parser.add_argument(
        "--delivery", required=True, help="a name that no other rows have had"
    )
    parser = add_command(subparsers, stream, *common_options, options.every)
    parser.add_argument("name", choices=STREAMS)

    parser = add_command(subparsers, query, options.data_dir, options.saving)
    parser.add_argument("name", choices=get_catalog(), metavar="name")


def two_way_tables(spark: SparkSession, args: Namespace) -> None:
    """Write the two-way reconciliation report from the loaded tables."""
    report = build_report(spark, args)
    print_row_counts(
        **two_way_report.from_tables(
            _build_exports(spark, args), report, strict=args.strict
        )
    )


def audit_tables(spark: SparkSession, args: Namespace) -> None:
    """Write the audit report from the loaded tables."""
    outputs = audit_report.run_from_tables(
        _build_exports(spark, args),
        build_report(spark, args),
        pairing=args.pairing,
        strict=args.strict,
    )
    print_row_counts(**outputs)


def review_lines(spark: SparkSession, args: Namespace) -> None:
    """Write the audit's pairs as numbered lines, sorted by store, day and signed difference."""
    report = build_report(spark, args)
    print_row_counts(
        lines=audit_report.save_review_lines(_build_exports(spark, args), report)
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Save the amounts and times that cannot be read."""
    report = build_report(spark, args)
    quarantine_df = checks.quarantine_cells(
        _build_exports(spark, args), report, strict=args.strict
    )
    print_row_counts(quarantine=quarantine_df)


def store_transactions(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the days covered by the loaded tables in the transactions table."""
    transactions.write_transactions(
        _build_exports(spark, args), Store(spark, args.output)
    )


def upsert_orders(spark: SparkSession, args: Namespace) -> None:
    """Upsert a delivery of English-format orders into the latest-state table."""
    incremental.upsert_orders(
        _build_exports(spark, args).english_orders, Store(spark, args.output)
    )


def extend_history(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of Spanish-format orders into the order history table."""
    incremental.update_order_history(
        _build_exports(spark, args).spanish_orders, Store(spark, args.output)
    )


def refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the two-way summary with a delivery of new tickets and orders."""
    exports = _build_exports(spark, args)
    store = Store(spark, args.output)
    input_dfs = exports.tickets, exports.spanish_orders
    print_row_counts(
        restatements=incremental.refresh_summary(*input_dfs, store, args.delivery)
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates its output as files are added to the tables."""
    store = Store(spark, args.output)
    STREAMS[args.name].start(
        _build_exports(spark, args), store, args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and write its result."""
    sheet = Sheet(
        get_catalog()[args.name](spark, args.tables), LABELS_BY_QUERY.get(args.name, {})
    )
    print_row_counts(**build_report(spark, args).write(**{args.name: sheet}))


def _build_exports(spark: SparkSession, args: Namespace) -> Exports:
    return Exports(spark, args.tables, build_rules(args))
