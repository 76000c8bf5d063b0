"""Helpers for validating, casting, renaming and cleaning DataFrame columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StringType, StructType

from daytally.errors import InputError
from daytally.rules import STORE_DAY


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, escaping headers such as ``Order Phone No.``."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(names: Iterable[str]) -> Column:
    """Return a condition that is true when all the named columns are non-null."""
    return reduce(
        lambda left, right: left & right, (F.col(name).isNotNull() for name in names)
    )


def where_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on values that were parsed from text, without parsing them a second time.

    Predicate pushdown copies the parsing expression into an ordinary filter, even though no scan
    can use such a filter. A generator that yields zero or one row is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def filter_valid_store_day(df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null store and day."""
    return where_parsed(df, all_not_null(STORE_DAY))


def require_columns(df: DataFrame, names: Iterable[str], input_name: str) -> None:
    """Fail fast with an ``InputError`` that lists every missing column."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise InputError(
            f"Input '{input_name}' lacks the columns: {', '.join(missing)}."
        )


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly. Missing columns become null."""
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            _conform_column(f.name, source_types.get(f.name), f.dataType).alias(f.name)
            for f in schema
        )
    )


def _conform_column(
    name: str, source_type: DataType | None, wanted: DataType
) -> Column:
    if source_type is None:
        return F.lit(None).cast(wanted)
    if isinstance(source_type, FractionalType) and isinstance(wanted, StringType):
        # An identifier that was loaded as a float must render as 1234567890, not 1.23456789E9.
        return F.regexp_replace(
            quoted_col(name).cast("decimal(38,10)").cast(wanted), r"\.?0*\z", ""
        )
    return quoted_col(name) if source_type == wanted else quoted_col(name).cast(wanted)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that a new name may equal another column's old name."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def prefix_columns(df: DataFrame, prefix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Prepend ``prefix`` and an underscore to every column name that is not in ``keep``."""
    return rename_columns(
        df, {name: f"{prefix}_{name}" for name in set(df.columns) - set(keep)}
    )


def strip_substring(df: DataFrame, target: str, keep: Iterable[str] = ()) -> DataFrame:
    """Remove all occurrences of ``target`` from every string column that is not in ``keep``."""
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    return df.withColumns(
        {
            name: F.replace(quoted_col(name), F.lit(target))
            for name in string_columns - set(keep)
        }
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
