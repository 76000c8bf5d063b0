"""Load input files into a table with one unparsed file per row.

File-based jobs take this table as input, so they work on both folders and Parquet archives of many
small files. Its columns are ``file_id``, ``kind``, ``folder``, ``file_name``, ``content`` and
``exported_at``. A large CSV file is split into several rows, numbered by an extra ``part`` column.
"""

import re
import warnings
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally import filesystem
from daytally.errors import InputError
from daytally.functions.text import decode_uri_path
from daytally.operators.columns import union_by_name
from daytally.operators.joins import lookup_join
from daytally.scratch import materialize, new_scratch_path
from daytally.sources.large_csv import split_into_parts
from daytally.sources.tables import build_stream_reader

Paths = str | Sequence[str]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_MAX_UNSPLIT_CSV_BYTES = 32 << 20
_HIDDEN_EXPORT_GLOB = "[_.]*.{csv,xlsx}"


def read_files(
    spark: SparkSession,
    *,
    recursive: bool = False,
    with_empty: bool = False,
    largest_whole_csv: int = _MAX_UNSPLIT_CSV_BYTES,
    **paths_by_kind: Paths,
) -> DataFrame:
    """Read the files of each kind from file or folder paths. A file's path is its ``file_id``.

    ``exported_at`` is the file's modification time. Zero-byte files contain no rows and are only
    included if ``with_empty`` is set.

    Example::

        read_files(spark, pos=["/exports/week-1", "/exports/week-2"], platform="/exports/all.csv")
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    dfs = (
        []
        if paths_by_kind
        else [_to_file_table(spark.createDataFrame([], _BINARY_FILE_SCHEMA), "")]
    )
    for kind, paths in paths_by_kind.items():
        scan_df = reader.load(_validate_paths(spark, kind, paths))
        dfs.append(
            _to_file_table(_split_large_csv_files(scan_df, largest_whole_csv), kind)
        )
        if hidden_files := _list_hidden_exports(spark, as_list(paths), recursive):
            dfs.append(
                _to_file_table(
                    _read_hidden_files(spark, hidden_files, largest_whole_csv), kind
                )
            )
        if with_empty:
            dfs.append(_to_file_table(_list_empty_files(scan_df), kind))
    files_df = union_by_name(dfs)
    return files_df.fillna({"part": 0}) if "part" in files_df.columns else files_df


def stream_files(spark: SparkSession, kind: str, folder: str) -> DataFrame:
    """Stream whole files as they arrive in a folder or its subfolders.

    The streaming source cannot list exports whose names start with ``_`` or ``.``. Any that exist
    at startup are reported in a warning.
    """
    reader = build_stream_reader(spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    scan_df = reader.option("recursiveFileLookup", True).load(
        *_validate_paths(spark, kind, folder)
    )
    if hidden_paths := sorted(_list_hidden_exports(spark, [folder], recursive=True)):
        message = (
            "These exports are left out until their names no longer start with _ or ."
        )
        warnings.warn("\n".join([message, *hidden_paths]), stacklevel=2)
    return _to_file_table(scan_df, kind)


def with_row_id(df: DataFrame, position_col: str) -> DataFrame:
    """Combine ``file_id`` and ``position_col`` into the ``row_id`` struct that plans expect."""
    return df.withColumn("row_id", F.struct("file_id", position_col)).drop(
        "file_id", position_col
    )


def as_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def _validate_paths(spark: SparkSession, kind: str, paths: Paths) -> list[str]:
    paths = as_list(paths)
    if not paths:
        raise InputError(f"Input '{kind}' is absent: no path was given.")
    for path in paths:
        if not filesystem.exists(spark, path):
            raise InputError(f"Input '{kind}' is absent: there is nothing at {path}.")
        if filesystem.skips_non_ascii_names(spark, path):
            raise InputError(
                f"Files with accents in their names would go unseen in {path}. "
                "Start Spark under a UTF-8 locale, such as LC_ALL=C.UTF-8."
            )
    return [filesystem.escape_glob(path) for path in paths]


def _list_hidden_exports(
    spark: SparkSession, paths: list[str], recursive: bool
) -> dict[str, int]:
    """Return the modification time, by path, of each export that Spark skips as a hidden file."""
    mtimes = {}
    for path in paths:
        pattern = filesystem.escape_glob(path)
        if path.rpartition("/")[2].startswith(("_", ".")):
            mtimes |= filesystem.get_modification_times(spark, pattern)
        mtimes |= filesystem.get_modification_times(
            spark, f"{pattern}/{_HIDDEN_EXPORT_GLOB}"
        )
        while recursive and filesystem.has_glob_match(
            spark, pattern := f"{pattern}/[!_.]*"
        ):
            mtimes |= filesystem.get_modification_times(
                spark, f"{pattern}/{_HIDDEN_EXPORT_GLOB}"
            )
    # Spark treats a name such as "_a=b" as a partition, so it already lists those files.
    return {
        path: mtime
        for path, mtime in mtimes.items()
        if not re.search("/_[^/]*=[^/]*$", path)
    }


def _read_hidden_files(
    spark: SparkSession, hidden_files: dict[str, int], max_unsplit_bytes: int
) -> DataFrame:
    """Read hidden files via visible copies, restoring their paths and modification times."""
    folder = new_scratch_path(spark, "hidden")
    names = [
        f"{index}.{path.rpartition('.')[2]}" for index, path in enumerate(hidden_files)
    ]
    for path, name in zip(hidden_files, names):
        filesystem.copy_file(spark, path, f"{folder}/{name}")
    mtimes = pa.array(hidden_files.values(), pa.timestamp("ms", "UTC"))
    original_metadata = pa.table(
        {"name": names, "path": list(hidden_files), "modificationTime": mtimes}
    )
    scan_df = spark.read.load(filesystem.escape_glob(folder), "binaryFile")
    return (
        _split_large_csv_files(scan_df, max_unsplit_bytes)
        .withColumn("name", F.substring_index("path", "/", -1))
        .drop("path", "modificationTime")
        .join(spark.createDataFrame(original_metadata), "name")
    )


def _split_large_csv_files(scan_df: DataFrame, max_unsplit_bytes: int) -> DataFrame:
    # A filter on length alone is pushed down, so the scan applies it before opening a file.
    is_large = F.col("length") > max_unsplit_bytes
    is_csv = F.col("path").endswith(".csv")
    large_files = (
        scan_df.filter(is_large).select("path", is_csv.alias("is_csv")).collect()
    )
    large_csv_paths = [file.path for file in large_files if file.is_csv]
    if not large_csv_paths:
        return scan_df
    spark = scan_df.sparkSession
    unsplit_dfs = [scan_df.filter(~is_large)]
    if non_csv_paths := [
        filesystem.escape_glob(file.path) for file in large_files if not file.is_csv
    ]:
        unsplit_dfs.append(spark.read.load(non_csv_paths, "binaryFile"))
    mtimes_df = scan_df.filter(is_large).select("path", "modificationTime")
    parts_df = lookup_join(
        split_into_parts(spark, large_csv_paths),
        materialize(mtimes_df, "times"),
        ["path"],
    )
    return union_by_name([*unsplit_dfs, parts_df])


def _list_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but skips during the scan."""
    input_files = pa.table({"uri": pa.array(scan_df.inputFiles(), pa.string())})
    uris_df = scan_df.sparkSession.createDataFrame(input_files)
    skipped_df = uris_df.select(decode_uri_path(F.col("uri")).alias("path")).subtract(
        scan_df.select("path")
    )
    return skipped_df.withColumns(
        {"content": F.lit(b""), "modificationTime": F.lit(None)}
    )


def _to_file_table(files_df: DataFrame, kind: str) -> DataFrame:
    return files_df.select(
        F.col("path").alias("file_id"),
        F.lit(kind).alias("kind"),
        F.regexp_replace("path", "/[^/]*$", "").alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        *(name for name in ("content", "part") if name in files_df.columns),
        F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
    )
