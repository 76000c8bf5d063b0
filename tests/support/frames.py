"""Helpers for building small test DataFrames and inspecting query results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daytally import statements
from daytally.sources import tables

ALL_TABLES = (
    *tables.DELIVERED_TABLES,
    tables.PLATFORM_PAYOUTS,
    tables.CSV_FILES,
    tables.WORKBOOK_FILES,
)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_file_table(spark, kind, files, content_type="string"):
    """Create a DataFrame of files from ``(file_name, content)`` pairs, with IDs starting at 1."""
    rows = [(file_id, kind, *file) for file_id, file in enumerate(files, 1)]
    schema = f"file_id long, kind string, file_name string, content {content_type}"
    return make_df(spark, schema, rows)


def count_rows(df, *columns):
    """Return a Counter of row tuples, optionally restricted to ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def read_rows(table, data_dir):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(table.path(data_dir)).to_pylist()


def write_rows(table, rows, path):
    """Write dictionaries to a Parquet file. Missing columns get a default value or null."""
    records = [
        {"folder": "week", "exported_at": datetime(2024, 3, 4), **row} for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_data_dir(data_dir, **rows_by_table):
    """Write rows to a data directory with sequential IDs. Omitted tables are written empty."""
    for table in ALL_TABLES:
        rows = enumerate(rows_by_table.get(table.name, []), 1)
        rows_with_ids = [{table.schema.names[0]: row_id, **row} for row_id, row in rows]
        write_rows(table, rows_with_ids, table.path(data_dir))
    return str(data_dir)


def run_statement(name, data_dir):
    """Run one of the library's SQL statements in DuckDB and return the resulting relation."""
    connection = duckdb.connect(config={"threads": 2})
    for table in ALL_TABLES:
        connection.read_parquet(table.path(data_dir)).create_view(table.name)
    return connection.sql(statements.build_statement(name))


def assert_matches_statement(df, name, data_dir):
    """Assert that columns and rows match the SQL result, duplicates included. Return the row count."""
    expected = run_statement(name, data_dir)
    assert df.columns == expected.columns
    actual_rows = count_rows(df)
    expected_rows = Counter(expected.fetchall())
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])
    return actual_rows.total()


def get_final_plan(df):
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Return the number of rows read by the Parquet scans of an already collected query."""

    def sum_scan_rows(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def with_settings(spark, settings):
    """Temporarily set Spark session configs. On exit they are unset, not restored."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
