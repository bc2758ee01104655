"""Reduce a DataFrame to a single fixed-shape NumPy array.

Each task computes a partial aggregate of its partition. With many tasks or large arrays, these are
merged on the cluster by tree reduction, so that no process has to hold or even receive them all.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from partyframe.session import get_shuffle_partitions

# Merging continues until the remaining arrays hold at most this many elements in total.
MAX_COLLECTED_NUMBERS = 1 << 22
ARRAYS_PER_MERGE = 64

Summarizer = Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]]


def reduce_to_array(
    frame: DataFrame,
    summarize: Summarizer,
    shape: Sequence[int],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    partitions: int | None = None,
) -> np.ndarray:
    """Apply `summarize` to each partition's batches and merge the resulting arrays.

    An array of zeros must be the identity for `merge`. If the DataFrame's number of `partitions` is
    known and small, no shuffle is needed.
    """

    def merge_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray:
        return np.asarray(reduce(merge, arrays, np.zeros(shape)))

    def decode_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(array.as_py()).reshape(shape)
            for batch in batches
            for array in batch["array"]
        )

    def reduce_partitions(df: DataFrame, to_arrays: Summarizer) -> DataFrame:
        def reduce_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"array": [merge_arrays(to_arrays(batches)).tobytes()]}
            )

        return df.mapInArrow(reduce_batches, "array binary")

    partials_df = reduce_partitions(frame, summarize)
    while partitions is None or (
        partitions > 1 and partitions * math.prod(shape) > MAX_COLLECTED_NUMBERS
    ):
        partitions = math.ceil(
            (partitions or get_shuffle_partitions(frame.sparkSession))
            / ARRAYS_PER_MERGE
        )
        partials_df = reduce_partitions(
            partials_df.repartition(partitions), decode_arrays
        )
    return merge_arrays(decode_arrays(partials_df.toArrow().to_batches()))
