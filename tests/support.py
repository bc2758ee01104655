"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import csv
import math
import os
import time
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from partyframe.session import local_frame

NAN, INF = math.nan, math.inf


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with multiple partitions, so that tests exercise merging of partial results."""
    return local_frame(spark, rows, schema).repartition(partitions)


def make_column_df(
    spark: SparkSession, values: Iterable, data_type: str = "double"
) -> DataFrame:
    """Create a DataFrame with the values in column `x` and their index in `id`."""
    return table(spark, f"id int, x {data_type}", enumerate(values))


def collect_column(df: DataFrame, column: str = "x") -> list:
    """Collect the values of one column, ordered by `id`."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.id)]


def write_csv_file(
    path: Path,
    header: Sequence[str],
    rows: Iterable[Sequence],
    line_terminator: str = "\n",
) -> str:
    """Write a single CSV file independently of Spark and return its path."""
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows([header, *rows])
    return str(path)


def append_stream_files(rows: DataFrame, folder: str) -> None:
    """Append Parquet files to a streaming source. Batches after the first are backdated a year to mimic a backfill."""
    existing_files = set(Path(folder).glob("*.parquet"))
    rows.write.parquet(folder, "append")
    for file in (
        set(Path(folder).glob("*.parquet")) - existing_files if existing_files else ()
    ):
        os.utime(file, (time.time() - 365 * 24 * 3600,) * 2)


def read_csv_folder(path: str | Path) -> list[dict[str, str]]:
    """Read the records in a CSV output folder independently of Spark, in file name order."""
    records = []
    for part_file in sorted(Path(path).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def list_visible_and_staged_outputs(folder: Path) -> list[str]:
    """Return the sorted names of a folder's visible outputs and any leftover staged outputs."""
    return sorted(
        path.name for path in [*folder.glob("[!._]*"), *folder.glob("_draft*")]
    )


@cache
def database(folder: Path) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in folder.glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that two collections contain the same rows in any order, comparing floats within `tolerance`."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: Path) -> None:
    expected = database(folder).sql(sql)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall(), tolerance=1e-7)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    return list(
        Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        ).values()
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
