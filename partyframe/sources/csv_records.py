"""Parse external CSV files consistently, regardless of file size.

The dialect is RFC 4180 with a header in the first line, after an optional byte-order mark. A quote
opens a quoted field only at the start of the field, and is literal elsewhere in an unquoted field.
Only an unquoted LF or CRLF ends a record, and empty lines between records are skipped. All other
text is preserved exactly.

A record with invalid quoting, or with more or fewer fields than the header, gets the error code
`shape`. It is never truncated, padded or silently dropped. Files are parsed once and checkpointed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    spark_partition_id,
    substring,
    transform,
    when,
)

from partyframe.functions.columns import column, require_columns
from partyframe.functions.csv_text import (
    BYTE_ORDER_MARK,
    is_number,
    split_raw_fields,
    null_if_missing,
    unquoted,
)
from partyframe.plans.storage import checkpoint_with_metrics
from partyframe.session import session_settings, get_shuffle_partitions
from partyframe.sources import csv_lines
from partyframe.sources.file_order import FILE_ORDER, part_number_sql
from partyframe.sources.files import FileSystemClient

# Columns that hold a malformed record's error code and raw text. Both are null for valid records.
PROBLEM, RECORD_TEXT = "_problem", "_record_text"

_IS_HEADER = "(block = 0 and place = 0)"
_EXCERPT_CHARS = 1000


@dataclass(frozen=True)
class CsvRecords:
    """Parsed records, excluding headers, with the columns in `names` plus `FILE_ORDER`, `PROBLEM` and `RECORD_TEXT`.

    Unquoted empty fields are null, as are all fields of a malformed record.
    """

    names: list[str]
    n_records: int
    has_bad_shapes: bool
    _records: DataFrame

    def as_text(self) -> DataFrame:
        """Return the records with every field as its original string value."""
        return self._judged(self._with_fields())

    def typed(self, schema: Mapping[str, str]) -> DataFrame:
        """Replace null markers with null and apply `schema`, which maps columns to `string` or `double`.

        Any other non-numeric value in a double column gives the record the error code `number`. The
        header must contain every column in `schema`, unless the file is completely empty.
        """
        if not self.names:
            return replace(self, names=list(schema)).typed(schema)
        fields_df = self._with_fields()
        numeric_columns = [
            name for name, data_type in schema.items() if data_type == "double"
        ]
        require_columns(fields_df, schema)
        normalized_df = fields_df.withColumns(
            {name: null_if_missing(column(name)) for name in self.names}
        )
        has_invalid_number = reduce(
            or_, [~is_number(column(name)) for name in numeric_columns], lit(False)
        )
        validated_df = normalized_df.withColumn(
            PROBLEM, coalesce(PROBLEM, when(has_invalid_number, "number"))
        )
        valid_values = {
            name: when(col(PROBLEM).isNull(), column(name)) for name in self.names
        }
        return self._judged(
            validated_df.withColumns(
                valid_values
                | {
                    name: valid_values[name].try_cast("double")
                    for name in numeric_columns
                }
            )
        )

    def _with_fields(self) -> DataFrame:
        is_well_formed = array_size("raw") == len(self.names)
        field_values = when(
            is_well_formed,
            transform("raw", lambda field: when(field != "", unquoted(field))),
        )
        file_order_sql = f"struct({part_number_sql("substring_index(file, '/', -1)")} as part, file, block, place)"
        fields_df = self._records.withColumn("texts", field_values).selectExpr(
            *[f"texts[{index}]" for index in range(len(self.names))],
            file_order_sql,
            f"if(array_size(raw) = {len(self.names)}, null, 'shape')",
            "coalesce(value, array_join(raw, ','))",
        )
        return fields_df.toDF(*self.names, FILE_ORDER, PROBLEM, RECORD_TEXT)

    @staticmethod
    def _judged(records_df: DataFrame) -> DataFrame:
        return records_df.withColumn(
            RECORD_TEXT, when(col(PROBLEM).isNotNull(), col(RECORD_TEXT))
        )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the valid records with their data columns and `FILE_ORDER`."""
    return records_df.filter(col(PROBLEM).isNull()).drop(PROBLEM, RECORD_TEXT)


def get_malformed_records(records_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the malformed records for quarantine, with `file`, any `extra_columns`, `csv_text` and `problem`."""
    error_columns = [col(RECORD_TEXT).alias("csv_text"), col(PROBLEM).alias("problem")]
    return records_df.filter(col(PROBLEM).isNotNull()).select(
        f"{FILE_ORDER}.file", *extra_columns, *error_columns
    )


def read_csv_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read records from a CSV file or a directory of files with the same header."""
    text_df = spark.read.text(path, lineSep="\n")
    lines_df = text_df.selectExpr(
        "_metadata.file_path as file", "_metadata.file_block_start as block", "value"
    )
    sql_conf = spark._jsparkSession.sessionState().conf()
    # Spark never splits a file below this size.
    is_split = FileSystemClient(spark).size(path) > min(
        sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes()
    )
    # Both scans must see the same splits, whose size would otherwise depend on the number of executors.
    with session_settings(
        spark, {"spark.sql.files.minPartitionNum": str(get_shuffle_partitions(spark))}
    ):
        return _parse_records(lines_df, is_split, path)


def parse_csv_lines(lines_df: DataFrame, file_name: str) -> CsvRecords:
    """Parse one file's records from a DataFrame of `file_name`, `line_id` and `line_text` (without the trailing LF)."""
    sorted_df = (
        lines_df.filter(col("file_name") == file_name)
        .select("line_id", "line_text")
        .orderBy("line_id")
    )
    # Range partition boundaries are sampled, so checkpoint the blocks to keep them stable across both scans.
    blocks_df, bounds = checkpoint_with_metrics(
        sorted_df.withColumn("block", spark_partition_id().cast("long")),
        first_line=F.min("line_id"),
        first_block=F.min("block"),
        last_block=F.max("block"),
    )
    without_bom = regexp_replace("line_text", rf"\A{BYTE_ORDER_MARK}", "")
    text = when(col("line_id") == bounds["first_line"], without_bom).otherwise(
        col("line_text")
    )
    prepared_df = blocks_df.select(
        lit(file_name), col("block") - (bounds["first_block"] or 0), text
    )
    return _parse_records(
        prepared_df.toDF("file", "block", "value"),
        bounds["first_block"] != bounds["last_block"],
        file_name,
    )


def _parse_records(lines_df: DataFrame, is_split: bool, source: str) -> CsvRecords:
    fragments_df = csv_lines.build_record_fragments(lines_df, is_split).withColumn(
        "is_cut", expr("is_continued or is_unfinished")
    )
    checkpointed_df, metrics = _checkpoint_raw_fields(fragments_df)
    record_dfs, all_metrics = [checkpointed_df.filter("not is_cut")], [metrics]
    if metrics["n_cut"]:
        checkpointed_df, metrics = _checkpoint_raw_fields(
            csv_lines.merge_record_fragments(
                checkpointed_df.filter("is_cut")
            ).withColumn("is_cut", lit(False))
        )
        record_dfs, all_metrics = [*record_dfs, checkpointed_df], [
            *all_metrics,
            metrics,
        ]

    headers = {
        tuple(metrics[key])
        for metrics in all_metrics
        for key in ("least", "greatest")
        if metrics[key] is not None
    }
    if len(headers) > 1:
        raise ValueError(
            f"the files of {source} have different headers: {sorted(headers)}"
        )
    if headers & {(), ("",)}:
        raise ValueError(f"the first line of {source} is no header")
    columns = [
        name or f"_c{index}" for header in headers for index, name in enumerate(header)
    ]
    if len(set(columns)) < len(columns):
        raise ValueError(f"the header of {source} names a column twice: {columns}")

    field_counts = {
        metrics[key] for metrics in all_metrics for key in ("narrowest", "widest")
    }
    records_df = reduce(
        DataFrame.union,
        [df.select("file", "block", "place", "raw", "value") for df in record_dfs],
    )
    n_records = sum(metrics["n_records"] for metrics in all_metrics)
    return CsvRecords(
        columns,
        n_records,
        bool(field_counts - {None, len(columns)}),
        records_df.filter(f"not {_IS_HEADER}"),
    )


def _checkpoint_raw_fields(fragments_df: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    """Split complete records into `raw` fields, checkpoint the result, and collect header and field count metrics.

    Partial or unparseable records keep their text in `value` instead. Oversized records keep only an excerpt.
    """
    trimmed_df = fragments_df.withColumn(
        "value",
        expr(
            r"if(not is_cut and endswith(value, '\r'), left(value, length(value) - 1), value)"
        ),
    )
    is_complete = ~col("is_cut")
    within_size_limit = octet_length("value") <= csv_lines.MAX_RECORD_BYTES
    parsed_df = trimmed_df.filter(f"is_cut or {_IS_HEADER} or value != ''").withColumn(
        "raw",
        when(
            is_complete & within_size_limit,
            split_raw_fields(col("value"), bare_quotes=True),
        ),
    )
    unparsed_text = when(
        is_complete & ~within_size_limit, substring("value", 1, _EXCERPT_CHARS)
    ).when(isnull("raw"), col("value"))
    header = when(
        is_complete & expr(_IS_HEADER), coalesce(transform("raw", unquoted), array())
    )
    field_count = when(
        is_complete & ~expr(_IS_HEADER), coalesce(array_size("raw"), lit(-1))
    )
    return checkpoint_with_metrics(
        parsed_df.withColumn("value", unparsed_text),
        n_cut=count_if("is_cut"),
        n_records=count(field_count),
        narrowest=F.min(field_count),
        widest=F.max(field_count),
        least=F.min(header),
        greatest=F.max(header),
    )
