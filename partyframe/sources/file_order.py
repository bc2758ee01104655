"""Capture source file row order in a column, since Spark does not preserve it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

FILE_ORDER = "_file_order"


def part_number_sql(file_name: str) -> str:
    """Return SQL for a Spark part file's number. As a string, `part-100000` would sort before `part-99999`."""
    return f"if(startswith({file_name}, 'part-'), try_cast(split_part({file_name}, '-', 2) as bigint), null)"


def with_file_order(scan_df: DataFrame, is_one_file: bool = False) -> DataFrame:
    """Add a `FILE_ORDER` column that sorts rows by file, then by position. Call this directly after reading."""
    sort_fields = (
        "_metadata.file_block_start as start, monotonically_increasing_id() as row"
    )
    if not is_one_file:
        sort_fields = f"{part_number_sql('_metadata.file_name')} as part, _metadata.file_path, {sort_fields}"
    return scan_df.withColumn(FILE_ORDER, expr(f"struct({sort_fields})"))
