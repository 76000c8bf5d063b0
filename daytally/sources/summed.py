"""Pre-aggregate tickets and orders per day to avoid row-level joins.

Dropping footers and looking up stores both join against tables that grow with the number of stores.
When only counts and totals are needed, aggregating first means only the aggregates are shuffled.
An aggregated row represents ``n_rows`` rows and can replace them in any plan that only compares
totals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.functions.text import file_stem
from daytally.rules import RULES, STORE_DAY, Rules
from daytally.sources import typed


def sum_without_footers(typed_lines: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ticket lines by file, day and ``group_cols``, then subtract each file's footer.

    ``group_cols`` should be low-cardinality so that each file has few groups. Lines without a
    business date are dropped.
    """
    totals = typed_lines.groupBy(
        *typed.TICKET_FILE_KEYS, "business_date", *group_cols
    ).agg(
        F.count("*").alias("n_lines"),
        money.total("amount").alias("line_total"),
        F.max("row_id").alias("last_row"),
        F.max_by("amount", "row_id").alias("last_amount"),
    )
    has_footer = F.col("last_row") == F.max("last_row").over(
        Window.partitionBy(*typed.TICKET_FILE_KEYS)
    )
    footer_amount = F.when(has_footer, F.col("last_amount"))
    ticket_totals = totals.withColumns(
        {
            "store": file_stem(F.col("file_name")),
            "n_rows": F.col("n_lines") - has_footer.cast("int"),
            "amount": money.amount_difference(
                "line_total", footer_amount, money.TOTAL_TYPE
            ),
        }
    )
    dated_totals = ticket_totals.filter("n_rows > 0 AND business_date IS NOT NULL")
    return dated_totals.select(*STORE_DAY, *group_cols, "n_rows", "amount")


def channel_tickets(lines: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Aggregate channel tickets from raw lines that still include their footers."""
    # Other tenders matter only as possible footers, so skip parsing their values.
    is_channel = F.col("tender") == rules.channel
    masked_cols = {
        name: F.when(is_channel, F.col(name)) for name in ("amount", "order_ts")
    }
    return sum_without_footers(
        typed.tickets(lines.withColumns(masked_cols), rules), "is_channel"
    )


def mapped_orders(
    orders: DataFrame, registry: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate English orders by store name and ``group_cols``, then look up store numbers."""
    totals = orders.groupBy("store_name", *group_cols).agg(
        F.count("*").alias("n_rows"), money.total("amount").alias("amount")
    )
    return typed.map_stores(totals, registry)


def sum_active_orders(orders: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate active orders per day using :func:`mapped_orders`."""
    return mapped_orders(
        orders.filter("is_active"), registry, "business_date", "is_active"
    )
