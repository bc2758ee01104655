"""Ingest uploaded CSV records into typed tables and quarantine malformed records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from partyframe.functions.columns import to_columns, select_columns
from partyframe.jobs.tables import deliver_tables
from partyframe.operators.alignment import POSITION_COLUMN, require_unique_columns
from partyframe.plans.ordering import sort_with_row_index
from partyframe.plans.storage import cached
from partyframe.session import map_concurrently
from partyframe.sources.csv_records import PROBLEM, RECORD_TEXT, get_malformed_records
from partyframe.sources.delivery import OutputCommitter
from partyframe.sources.file_order import FILE_ORDER
from partyframe.sources.uploads import scan_records


def ingest_uploads(
    records: DataFrame, schema: Mapping[str, str], table_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid records as typed rows and quarantine malformed ones with their raw text and error.

    Returns the valid and quarantined DataFrames, read back from storage.
    """
    spark = records.sparkSession
    paths = {"good": table_path, "bad": quarantine_path}
    with cached(scan_records(records, schema)) as scanned_df, OutputCommitter(
        spark
    ) as committer:
        tables = {
            "good": scanned_df.filter("problem is null").drop("csv_text", "problem"),
            "bad": scanned_df.filter("problem is not null").drop(*schema),
        }
        deliver_tables(committer, tables, paths, "parquet")
    valid_df, malformed_df = (
        spark.read.schema(df.schema).parquet(paths[name]) for name, df in tables.items()
    )
    return valid_df, malformed_df


def quarantine_records(
    spark: SparkSession,
    records: Mapping[str, DataFrame],
    paths: Mapping[str, str],
    *extra_cols: Column,
) -> dict[str, int]:
    """Write each party's malformed CSV records with their file, raw text and error. Return counts by party."""
    with OutputCommitter(spark) as committer:
        malformed_dfs = {
            party: get_malformed_records(records[party], *extra_cols) for party in paths
        }
        return deliver_tables(committer, malformed_dfs, paths, "parquet")


def assemble_by_position(
    spark: SparkSession,
    records: Mapping[str, DataFrame],
    output_paths: Mapping[str, str],
    quarantine_paths: Mapping[str, str],
) -> tuple[DataFrame | None, dict[str, Any]]:
    """Join CSV records by row position for parties with no join key, and write each party's file in that order.

    A malformed record keeps its position, with null fields, and is also quarantined. Returns the joined
    DataFrame, with a 1-based `row_no` and a `<party>_problem` column per party, and a report. If the
    parties' record counts differ, returns None and a report with an error, and writes only the quarantine.
    """
    fields = {
        party: df.drop(FILE_ORDER, PROBLEM, RECORD_TEXT).columns
        for party, df in records.items()
    }
    require_unique_columns(name for names in fields.values() for name in names)
    indexed_dfs = map_concurrently(
        spark,
        records,
        lambda party: sort_with_row_index(
            records[party], [col(FILE_ORDER)], POSITION_COLUMN
        ),
    )
    row_no = (col(POSITION_COLUMN) + 1).alias("row_no")
    report = {
        "records": map_concurrently(
            spark, indexed_dfs, lambda party: indexed_dfs[party].count()
        ),
        "quarantined": quarantine_records(spark, indexed_dfs, quarantine_paths, row_no),
        "owners": {name: party for party, names in fields.items() for name in names},
    }
    if len(set(report["records"].values())) > 1:
        return None, report | {
            "error": "parties without keys must have equally many records"
        }

    join_inputs = [
        df.select(
            POSITION_COLUMN,
            *to_columns(fields[party]),
            col(PROBLEM).alias(f"{party}_problem"),
        )
        for party, df in indexed_dfs.items()
    ]
    with OutputCommitter(spark) as committer:
        output_dfs = {
            party: select_columns(df, [POSITION_COLUMN, *fields[party]])
            for party, df in indexed_dfs.items()
        }
        report["written"] = deliver_tables(committer, output_dfs, output_paths)
    return (
        reduce(lambda left, right: left.join(right, POSITION_COLUMN), join_inputs)
        .select(row_no, "*")
        .drop(POSITION_COLUMN),
        report,
    )
