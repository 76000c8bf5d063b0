"""Reports: groups of named sheets that are written together, one dataset per sheet.

Sheets are stored at ``<folder>/<run>/<sheet>``. Readers use the latest completed run, so a rerun
replaces the report atomically and an interrupted run leaves it unchanged.
"""

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytally import filesystem
from daytally.errors import InputError
from daytally.operators.columns import rename_columns
from daytally.sinks.csv import read_csv, write_csv
from daytally.sinks.runs import RunLog, label_of

FileFormat = Literal["parquet", "csv"]


@dataclass(frozen=True)
class Sheet:
    """A DataFrame to write, with its original column labels and sheet title."""

    rows: DataFrame
    labels: Mapping[str, str] = field(default_factory=dict)
    title: str | None = None


@dataclass(frozen=True)
class Report:
    """The output location and format of a report.

    Attributes:
        original_labels: Whether to rename columns to the labels that auditors use.
        original_names: Whether to rename sheets to the titles that auditors use.
    """

    spark: SparkSession
    folder: str
    file_format: FileFormat = "parquet"
    original_labels: bool = False
    original_names: bool = False

    def write(self, **sheets: Sheet | DataFrame) -> dict[str, DataFrame]:
        """Write the sheets concurrently and read each back with its internal column names."""
        with self.new_run() as run_folder, ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(self._write_sheet),
                    sheet if isinstance(sheet, Sheet) else Sheet(sheet),
                    run_folder,
                    name,
                )
                for name, sheet in sheets.items()
            }
            return {name: future.result() for name, future in futures.items()}

    @contextmanager
    def new_run(self) -> Iterator[str]:
        """Yield a new run folder, which becomes the current report if the block succeeds."""
        with RunLog(self.spark, self.folder).new_run(self.file_format) as run:
            yield f"{self.folder}/{run}"

    def read(self) -> dict[str, DataFrame]:
        """Read the sheets of the latest completed run, with their columns as written."""
        runs = RunLog(self.spark, self.folder).completed()
        if not runs:
            raise InputError(f"There is no complete report in {self.folder}.")
        run_folder = f"{self.folder}/{runs[-1]}"
        return {
            name: self._read_sheet(f"{run_folder}/{name}", label_of(runs[-1]))
            for name in filesystem.list_names(self.spark, run_folder)
        }

    def _write_sheet(self, sheet: Sheet, run_folder: str, name: str) -> DataFrame:
        path = f"{run_folder}/{sheet.title if self.original_names and sheet.title else name}"
        df = _flatten_row_id(sheet.rows)
        output_df = rename_columns(df, sheet.labels) if self.original_labels else df
        if self.file_format == "csv":
            write_csv(output_df, path)
        else:
            output_df.write.parquet(path)
        return self._read_sheet(path, self.file_format, output_df.schema).toDF(
            *df.columns
        )

    def _read_sheet(
        self, path: str, file_format: str, schema: StructType | None = None
    ) -> DataFrame:
        if file_format == "csv":
            return read_csv(self.spark, path, schema)
        return self.spark.read.load(filesystem.escape_glob(path), "parquet", schema)


def _flatten_row_id(df: DataFrame) -> DataFrame:
    """Flatten struct columns, such as a ``row_id`` made of a file ID and a position."""
    return df.select(
        *(
            f"{f.name}.*" if isinstance(f.dataType, StructType) else f.name
            for f in df.schema
        )
    )
