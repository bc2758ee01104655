import numpy as np
import pytest

from partyframe.plans.blocks import GROUP_COLUMN, cached_blocks, pack_blocks


@pytest.fixture(scope="module")
def packed(spark):
    df = spark.range(1000, numPartitions=5).selectExpr(
        "double(nullif(id, 3)) as x", f"id % 3 as {GROUP_COLUMN}"
    )
    return pack_blocks(df.sortWithinPartitions(GROUP_COLUMN), lambda x: [x])


def test_sum_aggregates_all_blocks_or_single_group(packed):
    def compute_block_stats(x):
        return np.array([[np.nansum(x), 0], [np.isnan(x).sum(), len(x)]])

    with cached_blocks(packed) as blocks:
        assert blocks.group_sizes() == {0: 334, 1: 333, 2: 333}
        assert blocks.sum(compute_block_stats, (2, 2)).tolist() == [
            [sum(range(1000)) - 3, 0],
            [1, 1000],
        ]
        assert blocks.sum(compute_block_stats, (2, 2), group=1).tolist() == [
            [sum(range(1, 1000, 3)), 0],
            [0, 333],
        ]
        assert not blocks.sum(compute_block_stats, (2, 2), group=9).any()


def test_map_preserves_block_groups(packed):
    with cached_blocks(packed) as blocks:
        negated = blocks.map(lambda x: [-x, np.ones(len(x))])
    with cached_blocks(negated) as blocks:
        assert blocks.sum(lambda x, ones: x @ ones, (), group=2) == -sum(
            range(2, 1000, 3)
        )
