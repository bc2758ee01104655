"""Pack numeric rows into blocks of NumPy arrays and aggregate over them.

Training iterates over the same rows many times with different coefficients. With column
expressions, every iteration would be replanned and recompiled, and would decode the cache row by row.
Instead, rows are packed once into a DataFrame of blocks of a few megabytes each. In each iteration,
tasks process their own blocks and only fixed-size sums are collected to the driver.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from partyframe.plans.reduction import reduce_to_array
from partyframe.plans.storage import cached, checkpoint_frame
from partyframe.session import session_settings

GROUP_COLUMN = "_group"
VALUES_PER_BLOCK = 1 << 19

_BLOCK_SCHEMA = pa.schema(
    [
        (GROUP_COLUMN, pa.int64()),
        ("n_rows", pa.int64()),
        ("arrays", pa.list_(pa.binary())),
    ]
)


def rows_per_block(width: int) -> int:
    """Return the target row count for a block with `width` columns."""
    return max(VALUES_PER_BLOCK // width, 1)


def pack_blocks(
    frame: DataFrame,
    convert: Callable[..., Sequence[np.ndarray]],
    whole_groups: bool = False,
) -> DataFrame:
    """Pack a DataFrame into checkpointed blocks, each holding the arrays returned by `convert`.

    The last column must be `GROUP_COLUMN`, an integer group ID; a block never spans groups. Each
    partition should be sorted by it. `convert` receives the remaining columns, with nulls as NaN.
    With `whole_groups`, each group becomes one block, so the caller must limit group sizes.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _batches_to_blocks(batches, whole_groups):
            *columns, group_ids = (values.to_numpy() for values in block.columns)
            yield _serialize_block(group_ids[0], len(block), convert(*columns))

    return checkpoint_frame(
        frame.mapInArrow(pack_partition, from_arrow_schema(_BLOCK_SCHEMA))
    )


@dataclass(frozen=True)
class Blocks:
    """A cached DataFrame of blocks. Functions passed to its methods receive one block's arrays."""

    frame: DataFrame
    partitions: int

    def group_sizes(self) -> dict[int, int]:
        """Collect the row count of each non-empty group to the driver. Assumes a small number of groups."""
        return dict(self.frame.groupBy(GROUP_COLUMN).agg(F.sum("n_rows")).collect())

    def map(self, func: Callable[..., Sequence[np.ndarray]]) -> DataFrame:
        """Apply `func` to each block's arrays and checkpoint the resulting blocks."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group, n_rows, arrays in _deserialize_blocks(batches):
                yield _serialize_block(group, n_rows, func(*arrays))

        return checkpoint_frame(
            self.frame.mapInArrow(map_partition, from_arrow_schema(_BLOCK_SCHEMA))
        )

    def sum(
        self,
        func: Callable[..., np.ndarray],
        shape: Sequence[int],
        group: int | None = None,
    ) -> np.ndarray:
        """Sum `func` over all blocks, or only those in `group`. It must return an array of the given `shape`."""

        def compute_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (func(*arrays) for _, _, arrays in _deserialize_blocks(batches))

        blocks = (
            self.frame
            if group is None
            else self.frame.where(f"{GROUP_COLUMN} = {group}")
        )
        return reduce_to_array(
            blocks, compute_partials, shape, partitions=self.partitions
        )


@contextmanager
def cached_blocks(packed: DataFrame) -> Iterator[Blocks]:
    """Cache blocks on the executors for repeated passes. Lost blocks are reloaded from the checkpoint."""
    # Sending blocks to Python one at a time is twice as fast as copying many into one large batch.
    with cached(packed), session_settings(
        packed.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
    ):
        yield Blocks(packed, packed.rdd.getNumPartitions())


def _batches_to_blocks(
    batches: Iterable[pa.RecordBatch], whole_groups: bool
) -> Iterator[pa.Table]:
    """Buffer rows and yield a block when the group changes or, unless `whole_groups` is set, the block is full."""
    slices, remaining_capacity = [], 0
    for batch in filter(len, batches):
        group_boundaries = np.flatnonzero(np.diff(batch[GROUP_COLUMN].to_numpy())) + 1
        for start, end in pairwise([0, *group_boundaries, len(batch)]):
            if slices and (
                (remaining_capacity <= 0 and not whole_groups)
                or slices[0][GROUP_COLUMN][0] != batch[GROUP_COLUMN][start]
            ):
                yield pa.Table.from_batches(slices)
                slices = []
            remaining_capacity = (
                remaining_capacity if slices else rows_per_block(batch.num_columns)
            ) - (end - start)
            slices.append(batch[start:end])
    if slices:
        yield pa.Table.from_batches(slices)


def _serialize_block(
    group: int, n_rows: int, arrays: Sequence[np.ndarray]
) -> pa.RecordBatch:
    buffers = [io.BytesIO() for _ in arrays]
    for buffer, array in zip(buffers, arrays):
        np.save(buffer, array, allow_pickle=False)
    return pa.record_batch(
        [[group], [n_rows], [[buffer.getvalue() for buffer in buffers]]], _BLOCK_SCHEMA
    )


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    for batch in batches:
        for group, n_rows, arrays in zip(*batch.columns):
            yield group.as_py(), n_rows.as_py(), [
                np.load(pa.BufferReader(array.as_buffer())) for array in arrays
            ]
