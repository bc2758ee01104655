import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from partyframe.plans.quantiles import quantile_points
from partyframe.plans.sketches import approximate_quantiles
from tests.brute_force import exact_quantiles, is_approx_quantile
from tests.support import INF, NAN, make_column_df, table


def edge_case_columns(n_rows):
    rng = random.Random(3)
    samplers = {
        "normal": lambda: rng.gauss(0, 1),
        "heaped": lambda: rng.choice([0.0, 0.0, -0.0, 19.9, rng.expovariate(0.01)]),
        "narrow": lambda: 5e7 + rng.random() * 1e-5,
        "extreme": lambda: rng.choice([-1, 1]) * 10.0 ** rng.uniform(-320, 308),
        "gaps": lambda: rng.choice([None, NAN, INF, -INF, rng.random()]),
        "constant": lambda: 0.1,
        "empty": lambda: None,
    }
    return {
        name: [sampler() for _ in range(n_rows)] for name, sampler in samplers.items()
    }


def columns_to_df(spark, columns):
    return table(
        spark, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )


@pytest.mark.parametrize(("parts", "cuts_per_scan"), [(2, 65536), (7, 65536), (4, 8)])
def test_quantiles_are_exact(spark, parts, cuts_per_scan):
    columns = edge_case_columns(3000)
    actual = quantile_points(
        columns_to_df(spark, columns), list(columns), parts, cuts_per_scan=cuts_per_scan
    )
    assert actual == {
        name: exact_quantiles(values, parts) for name, values in columns.items()
    }


@given(
    st.lists(
        st.none() | st.floats() | st.sampled_from([1.0, 1.001, 1.002]), max_size=30
    ),
    st.integers(1, 12),
)
def test_quantiles_are_exact_for_small_inputs(spark, values, parts):
    assert quantile_points(make_column_df(spark, values), ["x"], parts) == {
        "x": exact_quantiles(values, parts)
    }


def test_approximate_quantile_points_meet_rank_error_bound_and_ignore_partitioning(
    spark,
):
    values = edge_case_columns(3000)["narrow"]
    points, repartitioned_points = (
        quantile_points(
            make_column_df(spark, values).repartition(n), ["x"], 8, 0.01, 64
        )
        for n in (2, 7)
    )
    assert points == repartitioned_points
    assert all(
        is_approx_quantile(values, point, index / 8, 0.01)
        for index, point in enumerate(points["x"])
    )


def test_sketch_quantiles_meet_rank_error_bound(spark):
    df = spark.range(400_000, numPartitions=7).selectExpr("exp(randn(1) * 3) as x")
    probabilities = [0.01, 0.25, 0.5, 0.9]
    values = df.toArrow()["x"].to_numpy()
    summary = approximate_quantiles(df, ["x"], probabilities).first()
    assert (summary.value_count, summary.min_value, summary.max_value) == (
        400_000,
        values.min(),
        values.max(),
    )
    assert all(
        is_approx_quantile(values, point, probability, 0.001)
        for point, probability in zip(summary.quantiles, probabilities)
    )


def test_sketches_ignore_missing_values(spark):
    columns = edge_case_columns(100)
    summaries = sorted(
        approximate_quantiles(
            columns_to_df(spark, columns), ["gaps", "empty"], [0.5]
        ).collect()
    )
    assert math.isfinite(summaries[0].quantiles[0]) and summaries[0].max_value < 1
    assert tuple(summaries[1]) == (1, 0, None, None, None)
