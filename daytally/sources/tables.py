"""Source table definitions: one Parquet table per export, all in the same data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from daytally import filesystem
from daytally.errors import InputError
from daytally.operators.columns import conform_columns, require_columns
from daytally.operators.sizing import repartition_small_file
from daytally.sinks.store import Store, StoredTable
from daytally.sources.versions import read_current_rows, filter_current_stream


def build_stream_reader(
    spark: SparkSession, *, in_portions: bool = True
) -> DataStreamReader:
    """Build a stream reader for files of any age. ``in_portions`` caps the micro-batch size."""
    # By default Spark would skip files that are a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", 256 << 30) if in_portions else reader


@dataclass(frozen=True)
class Table:
    """The name and declared schema of a source table.

    Attributes:
        has_footers: Whether rows that arrive together must be read in the same batch, so that the
            footer row can be identified.
        holds_files: Whether each row contains a whole file, which makes it expensive to process.
    """

    name: str
    schema: StructType
    has_footers: bool = False
    holds_files: bool = False

    @property
    def stored(self) -> StoredTable:
        """The stored table in the data directory that deliveries are loaded into."""
        return StoredTable(f"{self.name}.parquet")

    def path(self, data_dir: str) -> str:
        """Return the table's path, which may be a single file or a directory."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema. Raise if the table or a column is missing."""
        pattern = self._pattern(spark, data_dir)
        store = Store(spark, data_dir)
        if store.has_table(self.stored):
            return read_current_rows(store, self.stored)
        df = spark.read.parquet(pattern)
        if self.holds_files:
            df = repartition_small_file(df, self.path(data_dir))
        if df.schema == self.schema:
            return df
        require_columns(df, self.schema.names, self.name)
        return conform_columns(df, self.schema)

    def read_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a file stream, which also picks up files that are added later."""
        # The file stream source accepts a single file only through a glob pattern.
        pattern = self._pattern(spark, data_dir).removesuffix("parquet") + "{parquet}"
        reader = build_stream_reader(spark, in_portions=not self.has_footers)
        stream = reader.schema(self.schema).parquet(pattern, recursiveFileLookup=True)
        store = Store(spark, data_dir)
        if store.has_table(self.stored):
            return filter_current_stream(stream, store, self.stored)
        return stream

    def _pattern(self, spark: SparkSession, data_dir: str) -> str:
        path = self.path(data_dir)
        if not filesystem.exists(spark, path):
            raise InputError(
                f"Input '{self.name}' is absent: there is nothing at {path}."
            )
        return filesystem.escape_glob(path)


def _define_table(
    name: str,
    /,
    has_footers: bool = False,
    holds_files: bool = False,
    **columns: DataType,
) -> Table:
    schema = StructType([StructField(*column) for column in columns.items()])
    return Table(name, schema, has_footers, holds_files)


_ID = LongType()
_TEXT = StringType()
_MONEY = DecimalType(18, 4)
_TIME = TimestampNTZType()

POS_TICKETS = _define_table(
    "pos_tickets",
    has_footers=True,
    row_id=_ID,
    folder=_TEXT,
    file_name=_TEXT,
    tender=_TEXT,
    amount=_TEXT,
    order_ts=_TEXT,
    employee=_TEXT,
    order_id=_TEXT,
    exported_at=_TIME,
)
PLATFORM_ORDERS_ES = _define_table(
    "platform_orders_es",
    row_id=_ID,
    store=_TEXT,
    restaurant_id=_TEXT,
    order_id=_TEXT,
    order_ts=_TEXT,
    amount=_TEXT,
    status=_TEXT,
    cancelled_at=_TEXT,
    cancel_reason=_TEXT,
    cancel_type=_TEXT,
    exported_at=_TIME,
)
PLATFORM_ORDERS_EN = _define_table(
    "platform_orders_en",
    row_id=_ID,
    store_name=_TEXT,
    order_id=_TEXT,
    order_ts=_TEXT,
    status=_TEXT,
    amount=_MONEY,
    cancel_reason=_TEXT,
    cancel_owner=_TEXT,
    exported_at=_TIME,
)
POS_ORDERS = _define_table(
    "pos_orders",
    row_id=_ID,
    store=_TEXT,
    order_id=_TEXT,
    order_ts=_TEXT,
    order_type=_TEXT,
    status=_TEXT,
    customer=_TEXT,
    phone=_TEXT,
    amount=_MONEY,
    comments=_TEXT,
    exported_at=_TIME,
)
LEDGER_ENTRIES = _define_table(
    "ledger_entries",
    row_id=_ID,
    entry_date=_TEXT,
    entry_id=_TEXT,
    reference=_TEXT,
    amount=_MONEY,
    cost_center=_TEXT,
    entry_source=_TEXT,
    entry_type=_TEXT,
    origin=_TEXT,
    exported_at=_TIME,
)
STORE_REGISTRY = _define_table(
    "store_registry", row_id=_ID, store_name=_TEXT, store=_TEXT
)
# The tables that delivered files are loaded into.
DELIVERED_TABLES = (
    POS_TICKETS,
    PLATFORM_ORDERS_ES,
    PLATFORM_ORDERS_EN,
    POS_ORDERS,
    LEDGER_ENTRIES,
    STORE_REGISTRY,
)

PLATFORM_PAYOUTS = _define_table(
    "platform_payouts",
    row_id=_ID,
    payout_id=_TEXT,
    restaurant_id=_TEXT,
    period_start=_TEXT,
    commission=_MONEY,
    refunds=_MONEY,
    amount=_MONEY,
    exported_at=_TIME,
)

# Archives of raw, unparsed files, one file per row.
_FILE_TABLE_ARGS = {
    "holds_files": True,
    "file_id": _ID,
    "kind": _TEXT,
    "folder": _TEXT,
    "file_name": _TEXT,
}
CSV_FILES = _define_table(
    "csv_files", **_FILE_TABLE_ARGS, content=_TEXT, exported_at=_TIME
)
WORKBOOK_FILES = _define_table(
    "workbook_files", **_FILE_TABLE_ARGS, content=BinaryType(), exported_at=_TIME
)
