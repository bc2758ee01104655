"""Stream deduplication that scales to heavily duplicated keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def deduplicate_locally(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle or state.

    On a stream, `dropDuplicates` shuffles every row, sending all duplicates of a key to one task.
    Deduplicating locally first limits that skew to at most one row per key from each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                batch.select(keys).append_column(
                    "_row", pa.array(np.arange(len(batch)))
                )
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    arrival_column: str,
    horizon: str | None = None,
) -> DataFrame:
    """Keep one row per key over the lifetime of a stream by storing every key in state.

    `horizon` is a watermark delay, such as "14 days", that bounds the state. Use it when the transport
    guarantees that all duplicates arrive within this interval of each other, measured by `arrival_column`.
    """
    if not horizon:
        return stream.dropDuplicates(list(keys))
    watermarked_df = stream.withColumn(
        "_arrival", col(arrival_column).cast("timestamp")
    ).withWatermark("_arrival", horizon)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_arrival")
