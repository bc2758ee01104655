"""Read and write CSV files with headers, and infer column types for external CSV files.

CSV output from this module stores its schema in a sidecar file, so it round-trips losslessly without
schema inference. External files are read as strings by `csv_records`, and only the columns that an
operator computes on are cast. All other columns pass through unchanged, so `007` stays `007`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StringType, StructField, StructType

from partyframe.functions.columns import literal_sql, quoted
from partyframe.functions.csv_text import NULL_MARKERS, is_loose_number, is_whole_number
from partyframe.session import case_sensitive_columns
from partyframe.sources.file_order import with_file_order
from partyframe.sources.files import FileSystemClient

# The standard null markers, plus those that spreadsheets, databases and DataFrame libraries use for missing numbers.
_NUMERIC_NULL_MARKERS = (
    *NULL_MARKERS,
    "#N/A",
    "<NA>",
    "N/A",
    "NULL",
    "None",
    "n/a",
    "nan",
)

_LAYOUT_FILE = "_layout.json"
_UNTYPED = "untyped"
_CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_FORMAT_OPTIONS = {
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv_metadata(fs: FileSystemClient, path: str) -> dict[str, Any] | None:
    """Return the sidecar metadata written by `write_csv`, or None for an external CSV."""
    return (
        fs.read_json(f"{path}/{_LAYOUT_FILE}")
        if fs.exists(f"{path}/{_LAYOUT_FILE}")
        else None
    )


def read_csv(
    spark: SparkSession, path: str, metadata: Mapping[str, Any], ordered: bool = False
) -> DataFrame:
    """Read a directory created by `write_csv`. Each file was written by one task, so it needs no splitting."""
    # Use a null marker that matches no field, so only an unquoted empty field is null and `""` stays an empty string.
    options = {
        **_CSV_DIALECT_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        **metadata["options"],
    }
    return _scan(spark, path, StructType.fromJson(metadata["schema"]), options, ordered)


def write_csv(df: DataFrame, path: str, get_row_count: Callable[[], int]) -> None:
    """Write a new directory of CSV files with headers, plus a sidecar with the schema, options and row count."""
    options = dict(_CSV_FORMAT_OPTIONS)
    if len(df.columns) == 1:
        # A single empty field would be a blank line, which is skipped on read. Use a null marker that matches no value.
        options["nullValue"] = (
            f"null-{uuid.uuid4().hex}"
            if df.schema[0].dataType == StringType()
            else "NA"
        )
    df.write.options(header=True, **_CSV_DIALECT_OPTIONS, **options).csv(path)
    metadata = {
        "schema": df.schema.jsonValue(),
        "options": options,
        "n_records": get_row_count(),
    }
    FileSystemClient(df.sparkSession).write_json(f"{path}/{_LAYOUT_FILE}", metadata)


def mark_as_untyped(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Tag the given string columns as untyped in their metadata, making them eligible for `with_inferred_types`."""
    fields = [
        (
            StructField(field.name, field.dataType, metadata={_UNTYPED: True})
            if field.name in columns
            else field
        )
        for field in df.schema
    ]
    with case_sensitive_columns(df.sparkSession, df.columns):
        return df.to(StructType(fields))


def nullify_missing_markers(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace null markers with null in the given untyped columns. Values stay strings, so `01` and `1` differ."""
    return df.withColumns(
        {
            name: _cast_column(name, "string")
            for name in _get_untyped_columns(df, columns)
        }
    )


def with_inferred_types(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Cast the untyped columns among `columns` (default: all) to types inferred from all rows.

    A column becomes bigint if all its values are integers, or double if they are all numeric or all
    missing. Otherwise it stays a string. Null markers become null.
    """
    untyped_columns = _get_untyped_columns(df, columns)
    if not untyped_columns:
        return df
    cells_df = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, untyped_columns))})) as (column_no, text)"
    )
    text = col("text")
    # These type names happen to sort from narrowest to widest, so `max` picks the widest type.
    cell_type = when(is_whole_number(text), "bigint").when(
        is_loose_number(text), "double"
    )
    non_null_df = cells_df.filter(~text.isin(*_NUMERIC_NULL_MARKERS))
    inferred_types = dict(
        non_null_df.groupBy("column_no")
        .agg(F.max(cell_type.otherwise("string")))
        .collect()
    )
    return df.withColumns(
        {
            name: _cast_column(name, inferred_types.get(index, "double"))
            for index, name in enumerate(untyped_columns)
        }
    )


def _get_untyped_columns(df: DataFrame, columns: Collection[str] | None) -> list[str]:
    untyped_columns = [
        field.name for field in df.schema if field.metadata.get(_UNTYPED)
    ]
    return (
        untyped_columns
        if columns is None
        else [name for name in untyped_columns if name in columns]
    )


def _cast_column(name: str, data_type: str) -> Column:
    # The empty string is a valid value in a string column.
    null_markers = (
        filter(None, NULL_MARKERS) if data_type == "string" else _NUMERIC_NULL_MARKERS
    )
    is_missing = f"{quoted(name)} in ({', '.join(map(literal_sql, null_markers))})"
    return expr(f"if({is_missing}, null, cast({quoted(name)} as {data_type}))")


def _scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, Any],
    ordered: bool,
) -> DataFrame:
    # A scan rejects column names that differ only in case, unless the whole session is case-sensitive.
    has_case_collision = len({name.lower() for name in schema.names}) < len(schema)
    reader = spark.read.options(header=True, multiLine=True).options(**options)
    df = (
        reader.csv(path, _to_positional_schema(schema), enforceSchema=True)
        if has_case_collision
        else reader.csv(path, schema)
    )
    if ordered:
        df = with_file_order(
            df, is_one_file=not FileSystemClient(spark).is_folder(path)
        )
    return (
        df.toDF(*schema.names, *df.columns[len(schema) :]) if has_case_collision else df
    )


def _to_positional_schema(schema: StructType) -> StructType:
    fields = [
        StructField(f"_c{index}", field.dataType, metadata=field.metadata)
        for index, field in enumerate(schema)
    ]
    return StructType(fields)
