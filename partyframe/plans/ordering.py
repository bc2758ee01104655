"""Row numbers and running sums over a sort order, without sending a table or group to one task.

Rows are range-partitioned. Each partition is processed independently, then offset by the totals
of the preceding partitions, so the number of offsets follows the number of shuffle partitions.
The partitions are checkpointed because range boundaries are sampled and would differ if recomputed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from partyframe.functions.columns import array_sql, to_columns
from partyframe.plans.joins import measured
from partyframe.plans.storage import checkpoint_frame

# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def sort_with_row_index(
    df: DataFrame, order: Sequence[Column], index_column: str
) -> DataFrame:
    """Sort a DataFrame and add a consecutive, zero-based row index as `index_column`."""
    sorted_df = checkpoint_frame(
        df.orderBy(*order).withColumn("_mark", monotonically_increasing_id())
    )
    partition_id = shiftright("_mark", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = expr(array_sql(offsets, "bigint"))[partition_id]
    return sorted_df.withColumn(
        index_column, offset + col("_mark") % (1 << _ROW_BITS)
    ).drop("_mark")


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column],
    count_columns: Sequence[str],
) -> DataFrame:
    """Add per-group `running_<name>` (including the current row) and `total_<name>` for each count column.

    Counts must be non-null, non-negative integers, and `order` must have no ties within a group.
    The rows are shuffled once, regardless of group size.
    """
    group_keys = to_columns(group_by)
    sorted_df = df.orderBy(*group_keys, *order).withColumn(
        "_block", spark_partition_id()
    )
    partial_sums = checkpoint_frame(_with_partition_sums(sorted_df, count_columns))

    # A segment is the part of a group within one partition. Using a struct makes the join key null-safe.
    segment_key = struct("_block", *group_keys).alias("_cell")
    segments = partial_sums.groupBy("_block", *group_keys).agg(
        *[expr(f"sum({name}) as inside_{name}") for name in count_columns],
        *[
            expr(f"min(running_{name} - {name}) as other_groups_{name}")
            for name in count_columns
        ],
    )
    # These windows hold one row per segment, regardless of how many rows the group has.
    group_window = Window.partitionBy(*group_keys)
    running_window = group_window.orderBy("_block")
    offsets = [
        F.sum(f"inside_{name}").over(running_window)
        - col(f"inside_{name}")
        - col(f"other_groups_{name}")
        for name in count_columns
    ]
    totals = [
        F.sum(f"inside_{name}").over(group_window).alias(f"total_{name}")
        for name in count_columns
    ]
    corrections = measured(
        segments.select(segment_key, array(*offsets).alias("_shifts"), *totals)
    )

    # No segment is larger than a partition, so this join is not skewed even if it has to shuffle.
    running_sums = {
        f"running_{name}": expr(f"running_{name} + _shifts[{index}]")
        for index, name in enumerate(count_columns)
    }
    joined = partial_sums.select("*", segment_key).join(
        corrections.as_join_side(), "_cell"
    )
    return joined.withColumns(running_sums).drop("_cell", "_shifts", "_block")


def _with_partition_sums(df: DataFrame, count_columns: Sequence[str]) -> DataFrame:
    """Add `running_<name>`, the cumulative sum within the partition, for each count column.

    A window function could do the same, but would first shuffle and sort rows that are already sorted.
    """

    def append_running_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(count_columns, 0)
        for batch in filter(len, batches):
            for name in count_columns:
                sums = totals[name] + np.cumsum(batch[name].to_numpy(), dtype=np.int64)
                batch, totals[name] = (
                    batch.append_column(f"running_{name}", pa.array(sums)),
                    sums[-1],
                )
            yield batch

    running_fields = [
        StructField(f"running_{name}", LongType()) for name in count_columns
    ]
    return df.mapInArrow(append_running_sums, StructType([*df.schema, *running_fields]))
