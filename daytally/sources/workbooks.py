"""Read workbook exports, mapping columns by header name and casting to the source table types."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from daytally.functions.money import AMOUNT_TYPE, parse_amount
from daytally.functions.times import from_serial_date
from daytally.scratch import materialize
from daytally.sources.layouts import NULL_MARKERS, Layout, null_if_missing
from daytally.sources.xlsx import SHEET_ROW_SCHEMA, unpack_sheets

_TIME_COLUMNS = ("order_ts", "entry_date")


def is_workbook(layouts: Sequence[Layout]) -> Column:
    """Return whether a file's ``kind`` matches one of the given layouts."""
    return F.col("kind").isin([layout.kind for layout in layouts])


def open_workbooks(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Parse and materialize the matching workbooks for :func:`rows` and :func:`describe_files`."""
    workbook_files = files.where(is_workbook(layouts)).select(
        "file_id", "kind", "content"
    )
    header_specs = {
        layout.kind: (layout.banner_rows + 1, list(layout.headers.values()))
        for layout in layouts
    }
    schema = StructType(
        [*workbook_files.drop("content").schema, *from_arrow_schema(SHEET_ROW_SCHEMA)]
    )
    unpack = partial(unpack_sheets, wanted=header_specs, missing_texts=NULL_MARKERS)
    col_names = F.coalesce(
        *(
            F.when(F.col("kind") == layout.kind, F.lit(list(layout.headers)))
            for layout in layouts
        )
    )
    values = F.transform(
        "cells", lambda cell, index: _format_cell(col_names[index], cell, index)
    )
    sheets = workbook_files.mapInArrow(unpack, schema).withColumn("values", values)
    return materialize(sheets.drop("cells", "number_cells"), "sheets")


def _format_cell(col_name: Column, cell: Column, index: Column) -> Column:
    """Format a cell as a string, normalizing amounts and converting serial dates to timestamps."""
    text = null_if_missing(cell)
    is_number = F.array_contains("number_cells", index)
    rounded = F.bround(text.try_cast("decimal(38,23)"), 4).try_cast(AMOUNT_TYPE)
    amount = F.when(is_number, rounded).otherwise(parse_amount(text)).cast("string")
    # An invalid serial date is left as is and later fails parsing like any malformed timestamp.
    timestamp = F.coalesce(from_serial_date(text).cast("string"), text)
    is_serial_date = is_number & col_name.isin(*_TIME_COLUMNS)
    return (
        F.when(col_name == "amount", amount)
        .when(is_serial_date, timestamp)
        .otherwise(text)
    )


def rows(sheets: DataFrame, layout: Layout) -> DataFrame:
    """Return the data rows of a layout's valid workbooks, with ``file_id`` and ``sheet_row``."""
    is_data_row = (F.col("kind") == layout.kind) & F.col("sheet_row").isNotNull()
    value_cols = (
        F.get("values", index)
        .cast(AMOUNT_TYPE if name == "amount" else "string")
        .alias(name)
        for index, name in enumerate(layout.headers)
    )
    return sheets.where(is_data_row).select("file_id", "sheet_row", *value_cols)


def describe_files(sheets: DataFrame) -> DataFrame:
    """Return each workbook's ``error``, or its ``data_rows`` and ``absent_headers`` if readable."""
    return sheets.where(F.col("sheet_row").isNull()).drop("sheet_row", "values")
