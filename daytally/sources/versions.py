"""File versioning for the tables that deliveries are loaded into.

Each loaded version of a file gets a ``load_no``, stored in the upper 32 bits of its rows'
``row_id``. Replacing the file marks that number as retired, so stored rows are never rewritten.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.joins import lookup_join
from daytally.sinks.store import Store, StoredTable

RETIRED_LOADS = StoredTable("retired_loads")

_ROW_BITS = 32


def digests(files: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per file, with ``group_cols`` and a ``digest`` of its content."""
    content_cols = [name for name in ("content", "part") if name in files.columns]
    # Hashing skips nulls, so an unsplit file has the same digest with or without a part column.
    hash_inputs = [
        F.nullif(name, F.lit(0)) if name == "part" else name for name in content_cols
    ]
    return files.groupBy("file_id", *group_cols).agg(
        F.bit_xor(F.xxhash64(*hash_inputs)).alias("digest")
    )


def build_row_id() -> Column:
    """Pack ``load_no`` and ``source_row`` into a ``row_id``."""
    return F.shiftleft("load_no", _ROW_BITS) + F.col("source_row")


def with_origin(df: DataFrame) -> DataFrame:
    """Add the ``load_no`` and ``source_row`` columns by unpacking ``row_id``."""
    load_no = F.shiftright("row_id", _ROW_BITS)
    source_row = F.col("row_id") % (1 << _ROW_BITS)
    return df.withColumns({"load_no": load_no, "source_row": source_row})


def read_current_rows(store: Store, table: StoredTable) -> DataFrame:
    """Read a table, excluding rows from superseded file versions."""
    return _drop_retired_loads(store.read(table), store)


def filter_current_stream(
    stream: DataFrame, store: Store, table: StoredTable
) -> DataFrame:
    """Filter out rows that were already superseded or uncommitted when the stream started."""
    for folder in store.abandoned_folders(table):
        stream = stream.filter(~F.col("_metadata.file_path").contains(f"/{folder}/"))
    return _drop_retired_loads(stream, store)


def _drop_retired_loads(df: DataFrame, store: Store) -> DataFrame:
    current_df = lookup_join(
        with_origin(df), store.read(RETIRED_LOADS), ["load_no"], "left_anti"
    )
    return current_df.select(*df.columns)
