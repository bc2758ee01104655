import pytest
from pyspark.sql.functions import desc

from partyframe.plans import joins
from partyframe.plans.joins import (
    dimension_join,
    first_row_per_key,
    lookup_join,
    measured,
)
from tests.support import assert_rows, partition_sizes, get_physical_plan, table

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a skewed DataFrame of 24,000 rows: half have key 7 and one twelfth have a null key."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    key_expr = "case when id % 2 = 0 then 7 when id % 12 != 1 then id end as key"
    return spark.range(24_000, numPartitions=16).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(0, 24_000, 7).selectExpr("int(id) as key", "-id as found")


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_lookup_join_matches_plain_join_on_skewed_keys(
    skewed, lookup, how, shuffles_only
):
    assert_rows(
        lookup_join(skewed, lookup, ["key"], how),
        skewed.join(lookup, "key", how).collect(),
    )


def test_lookup_join_splits_hot_key_across_partitions(skewed, lookup, shuffles_only):
    assert max(partition_sizes(skewed.join(lookup, "key", "left"))) > 12_000
    assert max(partition_sizes(lookup_join(skewed, lookup, ["key"], "left"))) < 7000


def test_dimension_join_respects_broadcast_threshold(
    skewed, lookup, shuffles_only, monkeypatch
):
    dimension = measured(lookup)
    broadcast_df = dimension_join(skewed, dimension, ["key"], "inner")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", dimension.n_bytes - 1)
    shuffled_df = dimension_join(skewed, dimension, ["key"], "inner")
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert_rows(shuffled_df, broadcast_df.collect())


def test_measured_size_accounts_for_variable_length_values(spark):
    size = measured(
        table(
            spark,
            "a string, b array<string>",
            [("é" * 5000, ["x" * 1000]), (None, None)],
        )
    )
    assert size.n_rows == 2 and size.n_bytes > 11_000


def test_measured_size_of_empty_dataframe_is_zero(spark):
    size = measured(spark.range(10).groupBy("id").count().filter("count > 1"))
    assert (size.n_rows, size.n_bytes, size.frame.count()) == (0, 0, 0)


def test_first_row_per_key_partially_deduplicates_before_shuffle(skewed):
    deduplicated_df = first_row_per_key(skewed, ["key"], [desc("id")])
    assert "Partial" in get_physical_plan(deduplicated_df).partition("Exchange")[2]
    assert_rows(deduplicated_df.filter("key = 7"), [(7, 23_998)])
