"""Validation checks for input files and loaded tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.errors import InputError
from daytally.operators.columns import union_by_name
from daytally.operators.joins import lookup_join
from daytally.scratch import materialize


def get_file_statuses(*metadata_dfs: DataFrame) -> DataFrame:
    """Derive the status of each CSV file or workbook from its reader's ``describe_files``."""
    files_df = union_by_name(metadata_dfs)
    error = (
        F.col("error") if "error" in files_df.columns else F.lit(None).cast("string")
    )
    status = (
        F.when(error.isNotNull(), "unreadable")
        .when(F.col("data_rows") == 0, "empty")
        .when(F.size("absent_headers") > 0, "missing_columns")
        .otherwise("ok")
    )
    missing_columns = F.when(
        status == "missing_columns", F.array_join("absent_headers", "|")
    )
    return files_df.select(
        "file_id",
        "kind",
        status.alias("status"),
        "data_rows",
        missing_columns.alias("missing_columns"),
        error.alias("error"),
    )


def find_invalid_files(*metadata_dfs: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_file_statuses` whose status is not ``ok``."""
    return get_file_statuses(*metadata_dfs).filter("status != 'ok'")


def find_ignored_files(files_df: DataFrame, is_export: Column) -> DataFrame:
    """Return the files that no job reads, with the status ``ignored``."""
    return files_df.filter(~is_export).select(
        "file_id", "kind", F.lit("ignored").alias("status")
    )


def find_duplicate_files(**sources: DataFrame) -> DataFrame:
    """Return unsplit files with the same content as an earlier file of the same source and kind.

    The rows in these files would be double-counted.
    """
    content = F.col("content").cast("binary")
    digests_df = union_by_name(
        files_df.filter(F.length(content) > 0).select(
            F.lit(source).alias("source"),
            "file_id",
            "kind",
            "file_name",
            F.sha2(content, 256).alias("sha256"),
        )
        for source, files_df in sources.items()
    )
    digests_df = materialize(digests_df, "digests")
    dedup_keys = ["source", "kind", "sha256"]
    originals_df = digests_df.groupBy(*dedup_keys).agg(
        F.min("file_id").alias("first_file_id")
    )
    return lookup_join(digests_df, originals_df, dedup_keys).filter(
        "file_id > first_file_id"
    )


def require_rows(**inputs: DataFrame) -> None:
    """Raise an ``InputError`` listing all empty inputs, if there are any."""
    if empty_inputs := [name for name, df in inputs.items() if df.isEmpty()]:
        raise InputError(
            f"These inputs are absent, empty or unusable: {', '.join(empty_inputs)}."
        )
