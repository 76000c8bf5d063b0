"""Typed views of the loaded exports in one data folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daytally.rules import RULES, Rules
from daytally.sources import summed, tables, typed


class Exports:
    """The inputs to all query plans. Each table is read lazily, when one of its views is used."""

    def __init__(self, spark: SparkSession, data_dir: str, rules: Rules = RULES):
        self.spark = spark
        self.data_dir = data_dir
        self.rules = rules

    def raw(self, table: tables.Table) -> DataFrame:
        """Read a raw table without any transformations."""
        return table.read(self.spark, self.data_dir)

    def stream(self, table: tables.Table) -> DataFrame:
        """Read a table as a streaming file source."""
        return table.read_stream(self.spark, self.data_dir)

    @cached_property
    def ticket_lines(self) -> DataFrame:
        """Unparsed lines of the ticket files, excluding footers."""
        return typed.drop_footers(self.raw(tables.POS_TICKETS))

    @cached_property
    def tickets(self) -> DataFrame:
        """POS tickets for all tender types."""
        return typed.tickets(self.ticket_lines, self.rules)

    @cached_property
    def summed_tickets(self) -> DataFrame:
        """Channel tickets aggregated by day. Cheaper than :attr:`tickets` when totals suffice."""
        return summed.channel_tickets(self.raw(tables.POS_TICKETS), self.rules)

    @cached_property
    def spanish_orders(self) -> DataFrame:
        """Platform orders of all statuses that tickets are reconciled against."""
        return typed.spanish_orders(self.raw(tables.PLATFORM_ORDERS_ES), self.rules)

    @cached_property
    def payouts(self) -> DataFrame:
        """Weekly payouts from the platform to the restaurants."""
        return typed.payouts(self.raw(tables.PLATFORM_PAYOUTS), self.rules)

    @cached_property
    def english_orders(self) -> DataFrame:
        """Platform orders of all statuses for the audit, including those of unmapped stores."""
        return typed.english_orders(self.raw(tables.PLATFORM_ORDERS_EN), self.rules)

    @cached_property
    def registry(self) -> DataFrame:
        """Lookup table from platform store names to store numbers."""
        return self.raw(tables.STORE_REGISTRY)

    @cached_property
    def mapped_orders(self) -> DataFrame:
        """Platform orders of all statuses for the audit, enriched with store numbers."""
        return typed.map_stores(self.english_orders, self.registry)

    @cached_property
    def summed_orders(self) -> DataFrame:
        """Active orders aggregated by day. Cheaper than :attr:`mapped_orders` for totals."""
        return summed.sum_active_orders(self.english_orders, self.registry)

    @cached_property
    def till_orders(self) -> DataFrame:
        """POS orders of all types and statuses."""
        return typed.till_orders(self.raw(tables.POS_ORDERS), self.rules)

    @cached_property
    def ledger(self) -> DataFrame:
        """Ledger entries for all channels."""
        return typed.ledger_entries(self.raw(tables.LEDGER_ENTRIES), self.rules)
