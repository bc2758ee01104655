"""Read and write party tables as CSV with a header or as Parquet. A table is a file or a folder of files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from partyframe.session import case_sensitive_columns
from partyframe.sources import csv_files
from partyframe.sources.csv_records import (
    get_malformed_records,
    read_csv_records,
    get_valid_records,
)
from partyframe.sources.file_order import FILE_ORDER, with_file_order
from partyframe.sources.files import FileSystemClient

TABLE_FORMATS = ("csv", "parquet")

_PARQUET_MAGIC = b"PAR1"

# Callback that takes the output of `get_malformed_records` and returns its row count.
Quarantine = Callable[[DataFrame], int]


@dataclass(frozen=True)
class LoadedTable:
    """A table's DataFrame and its row count, if already known."""

    frame: DataFrame
    n_rows: int | None = None

    def count(self) -> int:
        """Return the row count without a data scan, using the known CSV count or Parquet metadata."""
        return self.frame.count() if self.n_rows is None else self.n_rows


def load_table(
    spark: SparkSession,
    path: str,
    ordered: bool = False,
    quarantine: Quarantine | None = None,
) -> LoadedTable:
    """Load a table, detecting Parquet or CSV from its content. `ordered` adds the `FILE_ORDER` column.

    Malformed CSV records raise a ValueError unless a `quarantine` callback is provided.
    """
    fs_client = FileSystemClient(spark)
    data_file = fs_client.any_data_file(path)
    if data_file is None:
        raise ValueError(f"input does not exist: {path}")
    if fs_client.read_bytes(data_file, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC:
        scan_df = spark.read.parquet(path)
        return LoadedTable(
            with_file_order(scan_df, is_one_file=data_file == path)
            if ordered
            else scan_df
        )
    if metadata := csv_files.read_csv_metadata(fs_client, path):
        return LoadedTable(
            csv_files.read_csv(spark, path, metadata, ordered),
            metadata.get("n_records"),
        )

    csv = read_csv_records(spark, path)
    n_malformed = 0
    if csv.has_bad_shapes:
        n_malformed = (quarantine or _fail_on_malformed_records)(
            get_malformed_records(csv.as_text())
        )
    valid_df = csv_files.mark_as_untyped(get_valid_records(csv.as_text()), csv.names)
    return LoadedTable(
        valid_df if ordered else valid_df.drop(FILE_ORDER), csv.n_records - n_malformed
    )


def read_table(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """Load a table with `load_table` and return its DataFrame."""
    return load_table(spark, path, ordered).frame


def write_table(df: DataFrame, path: str, file_format: str = "csv") -> int:
    """Write to a new folder, one file per task, and return the number of records written."""
    observation = Observation()
    with case_sensitive_columns(df.sparkSession, df.columns):
        observed_df = df.observe(observation, F.count("*").alias("records"))
        if validate_table_format(file_format) == "csv":
            csv_files.write_csv(observed_df, path, lambda: observation.get["records"])
        else:
            observed_df.write.parquet(path)
    return observation.get["records"]


def validate_table_format(file_format: object) -> str:
    """Return `file_format` if it is supported, otherwise raise a ValueError."""
    if file_format not in TABLE_FORMATS:
        raise ValueError(
            f"output_format must be one of {TABLE_FORMATS}, not {file_format!r}"
        )
    return file_format


def count_records(spark: SparkSession, path: str) -> int:
    """Re-read a table and count its records (not lines), excluding headers. Return 0 if it is missing."""
    return (
        read_table(spark, path).count()
        if FileSystemClient(spark).any_data_file(path)
        else 0
    )


def _fail_on_malformed_records(bad: DataFrame) -> int:
    n_malformed, (file, text) = bad.selectExpr(
        "count(*)", "min(struct(file, left(csv_text, 200)))"
    ).first()
    raise ValueError(
        f"{n_malformed} records have broken quoting or a wrong number of fields, such as {text!r} in {file};"
        " mend them, or name a quarantine for them"
    )
