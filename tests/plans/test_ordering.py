import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from partyframe.plans import joins
from partyframe.plans.ordering import sort_with_row_index, with_running_sums
from partyframe.session import session_settings
from tests.support import assert_rows, make_column_df, partition_sizes, table


def test_row_index_is_contiguous_across_partitions(spark):
    values = [f"{prefix}{index}" for prefix in "aBé😀" for index in range(1000)]
    indexed_df = sort_with_row_index(
        make_column_df(spark, values, "string"), [col("x")], "place"
    )
    assert len(partition_sizes(indexed_df)) > 1
    assert_rows(indexed_df.select("place", "x"), enumerate(sorted(values)))


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_running_sums_span_partitions_and_reset_per_group(
    spark, monkeypatch, shuffles_only, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, expected = random.Random(1), []
    for group, size in {None: 40, "dominant": 3000, "single": 1, "small": 25}.items():
        counts = [rng.choice([0, 1, 5, 2**40]) for _ in range(size)]
        expected += [
            (group, -index, n, running_sum, sum(counts))
            for index, (n, running_sum) in enumerate(zip(counts, accumulate(counts)))
        ]
    df = table(spark, "group string, at int, n long", [row[:3] for row in expected])

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        result_df = with_running_sums(df, ["group"], [desc("at")], ["n"])
    assert_rows(result_df, expected)
    assert max(partition_sizes(result_df)) < 2000


def test_empty_input_returns_no_rows(spark):
    empty_df = make_column_df(spark, [], "long")
    assert sort_with_row_index(empty_df, [col("x")], "place").count() == 0
    assert with_running_sums(empty_df, [], [col("id")], ["x"]).count() == 0
