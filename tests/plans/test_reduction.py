import numpy as np
import pytest

from partyframe.plans import reduction


@pytest.mark.parametrize("partitions", [9, None], ids=["known", "unknown"])
def test_tree_reduction_includes_all_partitions(spark, monkeypatch, partitions):
    monkeypatch.setattr(reduction, "MAX_COLLECTED_NUMBERS", 0)
    monkeypatch.setattr(reduction, "ARRAYS_PER_MERGE", 2)

    def count_last_digits(batches):
        return (
            np.bincount(batch["id"].to_numpy() % 10, minlength=10) for batch in batches
        )

    df = spark.range(1003, numPartitions=9)
    assert (
        list(
            reduction.reduce_to_array(
                df, count_last_digits, [10], partitions=partitions
            )
        )
        == [101] * 3 + [100] * 7
    )
    assert not reduction.reduce_to_array(
        df.filter("false"), count_last_digits, [10], partitions=partitions
    ).any()
