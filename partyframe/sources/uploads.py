"""Parse uploaded CSV files stored as one row per record, where each file has its own header.

The input has `record_id` (read order), `file_name` and `csv_text`. A file's first record is its
header. Records are parsed independently, so one large file scales as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    transform,
    when,
)

from partyframe.functions.columns import column
from partyframe.functions.csv_text import (
    BYTE_ORDER_MARK,
    is_number,
    is_whole_number,
    split_raw_fields,
    null_if_missing,
    unquoted,
)
from partyframe.plans.joins import SizedFrame, dimension_join, measured

_TYPE_VALIDATORS = {"bigint": is_whole_number, "double": is_number}


def extract_file_headers(records: DataFrame) -> DataFrame:
    """Return the `header_id` and `header` (column names, or null if unparseable) for each `file_name`."""
    header_ids = records.groupBy("file_name").agg(F.min("record_id").alias("record_id"))
    headers = records.join(
        measured(header_ids.select("record_id")).as_join_side(),
        "record_id",
        "left_semi",
    )
    column_names = transform(
        split_raw_fields(regexp_replace("csv_text", rf"\A{BYTE_ORDER_MARK}", "")),
        unquoted,
    )
    return headers.select(
        "file_name", col("record_id").alias("header_id"), column_names.alias("header")
    )


def _split_records(records: DataFrame, layouts: SizedFrame) -> DataFrame:
    """Split non-header records into raw `fields`, which is null for malformed records.

    `layouts` has one row per `file_name`, with its `header_id` and its column count as `width`.
    """
    data_df = dimension_join(records, layouts, ["file_name"], "inner").filter(
        "record_id != header_id"
    )
    split_df = data_df.withColumn("fields", split_raw_fields(col("csv_text")))
    return split_df.withColumn(
        "fields", when(array_size("fields") == col("width"), col("fields"))
    )


def scan_records(records: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse and cast records using a `schema` that maps column names to `string`, `bigint` or `double`.

    `problem` is `shape` for invalid quoting or a wrong field count, `number` for an invalid value
    in a numeric field, and null otherwise. Invalid records keep their `csv_text` and have null
    typed values. Columns missing from a file are null.
    """
    unsupported_types = sorted(set(schema.values()) - {"string", *_TYPE_VALIDATORS})
    if unsupported_types:
        raise ValueError(f"unsupported column types: {unsupported_types}")
    positions = array(
        *[(array_position("header", name) - 1).cast("int") for name in schema]
    )
    layouts = (
        extract_file_headers(records)
        .withColumns({"width": array_size("header"), "places": positions})
        .drop("header")
    )
    raw_df = _split_records(records, measured(layouts)).select(
        "record_id",
        "file_name",
        "csv_text",
        when(col("fields").isNull(), "shape").alias("problem"),
        *[
            unquoted(get("fields", col("places")[index])).alias(name)
            for index, name in enumerate(schema)
        ],
    )
    values = {name: null_if_missing(column(name)) for name in schema}
    type_errors = [
        ~_TYPE_VALIDATORS[dtype](values[name])
        for name, dtype in schema.items()
        if dtype in _TYPE_VALIDATORS
    ]
    validated_df = raw_df.withColumn(
        "problem",
        coalesce("problem", when(reduce(or_, type_errors, lit(False)), "number")),
    )
    is_valid = col("problem").isNull()
    typed_columns = [
        when(is_valid, values[name].try_cast(dtype)).alias(name)
        for name, dtype in schema.items()
    ]
    invalid_text = when(~is_valid, col("csv_text")).alias("csv_text")
    return validated_df.select(
        "record_id", "file_name", *typed_columns, invalid_text, "problem"
    )


def infer_file_schemas(records: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, with value and missing counts, ignoring malformed records."""
    headers = measured(
        extract_file_headers(records).withColumn("width", array_size("header"))
    )
    cells = _split_records(records, headers).select(
        "file_name", posexplode_outer("fields").alias("place", "field")
    )
    value = col("value")
    column_stats = (
        cells.withColumn("value", null_if_missing(unquoted(col("field"))))
        .groupBy("file_name", "place")
        .agg(
            count("*").alias("field_count"),
            count(value).alias("value_count"),
            bool_and(is_whole_number(value)).alias("all_whole"),
            bool_and(is_number(value)).alias("all_numbers"),
        )
    )
    header_columns = headers.frame.select(
        "file_name", posexplode("header").alias("place", "column_name")
    )
    return header_columns.join(column_stats, ["file_name", "place"], "left").select(
        "file_name",
        (col("place") + 1).alias("column_no"),
        "column_name",
        expr(
            "case when all_whole then 'bigint' when not all_numbers then 'string' else 'double' end as data_type"
        ),
        coalesce("value_count", lit(0)).alias("value_count"),
        coalesce(col("field_count") - col("value_count"), lit(0)).alias(
            "missing_count"
        ),
    )
