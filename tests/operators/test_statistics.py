from datetime import date

import numpy as np
import pytest

from partyframe.operators.correlation import classify_collinearity, compute_correlations
from partyframe.operators.statistics import (
    approximate_quartiles,
    missing_values,
    numeric_statistics,
    text_statistics,
)
from partyframe.session import session_settings
from tests.brute_force import inflation_factors
from tests.support import INF, NAN, assert_rows, make_column_df, table

STATISTIC_COLUMNS = [
    "min_value",
    "max_value",
    "mean",
    "variance",
    "std",
    "skewness",
    "kurtosis",
    "q1",
    "median",
    "q3",
]


def collect_statistics(spark, values):
    row = numeric_statistics(make_column_df(spark, values), ["x"]).first()
    return (row.value_count, row.missing_count), [
        row[name] for name in STATISTIC_COLUMNS
    ]


def correlate_matrix(spark, matrix):
    column_names = [f"c{index}" for index in range(matrix.shape[1])]
    return compute_correlations(
        table(
            spark, ", ".join(f"{name} double" for name in column_names), matrix.tolist()
        ),
        column_names,
    )


@pytest.fixture
def related():
    matrix = np.random.default_rng(5).normal(size=(400, 4))
    matrix[:, 3] = matrix[:, 0] - matrix[:, 1] + 0.2 * matrix[:, 3]
    return matrix


def test_statistics_match_numpy(spark):
    x = 1e6 + np.random.default_rng(1).lognormal(size=301)
    z = (x - x.mean()) / x.std()
    moments = [x.mean(), x.var(ddof=1), x.std(ddof=1), np.mean(z**3), np.mean(z**4) - 3]
    counts, stats = collect_statistics(spark, [*x, None, NAN, INF])
    assert counts == (301, 3)
    assert stats == pytest.approx(
        [x.min(), x.max(), *moments, *np.quantile(x, [0.25, 0.5, 0.75])], rel=1e-9
    )


def test_statistics_of_degenerate_columns(spark):
    assert collect_statistics(spark, [0.1] * 37) == (
        (37, 0),
        [0.1, 0.1, 0.1, 0.0, 0.0, None, None, 0.1, 0.1, 0.1],
    )
    assert collect_statistics(spark, [2.0, None]) == (
        (1, 1),
        [2.0, 2.0, 2.0, None, None, None, None, 2.0, 2.0, 2.0],
    )
    assert collect_statistics(spark, [NAN]) == ((0, 1), [None] * 10)
    assert collect_statistics(spark, []) == ((0, 0), [None] * 10)
    assert_rows(
        approximate_quartiles(make_column_df(spark, []), ["x"]), [("x", 0, *[None] * 5)]
    )


def test_text_statistics_and_missing_value_counts(spark):
    rows = [
        ("", date(2025, 1, 2), NAN),
        ("😀", None, INF),
        ("￿", None, None),
        ("nan", None, 0.0),
    ]
    df = table(spark, "word string, day date, x double", rows)
    expected = [("word", 4, 0, "", "😀"), ("day", 1, 3, "2025-01-02", "2025-01-02")]
    assert_rows(text_statistics(df, ["word", "day"]), expected)
    assert_rows(
        missing_values(df),
        [("word", 4, 0, 0.0), ("day", 4, 3, 0.75), ("x", 4, 3, 0.75)],
    )
    assert_rows(
        missing_values(make_column_df(spark, [])),
        [("id", 0, 0, None), ("x", 0, 0, None)],
    )


def test_correlations_match_numpy_with_large_offsets(spark, related):
    matrix_with_missing = np.vstack(
        [
            related * [1, 1e-3, 1e6, 1] + [5e7, 0, 0, -1e5],
            [[NAN, 1, 1, 1], [1, 1, INF, 1]],
        ]
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        correlations = correlate_matrix(spark, matrix_with_missing)
    assert correlations.n_rows == 400
    assert correlations.matrix == pytest.approx(np.corrcoef(related.T), abs=1e-8)


def test_constant_column_correlations_are_undefined_including_diagonal(spark, related):
    related[:, 2] = 0.1
    correlations = correlate_matrix(spark, related)
    assert (
        set(correlations.by_name()["c2"].values()) == {None}
        and correlations.by_name()["c0"]["c0"] == 1
    )
    assert set(correlations.inflation_factors().values()) == {None}


def test_vif_matches_per_column_regressions(spark, related):
    vifs = correlate_matrix(spark, related).inflation_factors()
    assert list(vifs.values()) == pytest.approx(inflation_factors(related))


def test_vif_is_undefined_for_perfect_collinearity_or_too_few_rows(spark, related):
    collinear_matrix = np.column_stack([related, related[:, 0] + 2 * related[:, 2]])
    for matrix in (collinear_matrix, related[:4], related[:1], related[:0]):
        assert set(correlate_matrix(spark, matrix).inflation_factors().values()) == {
            None
        }


def test_collinearity_severity_increases_above_vif_five_and_ten():
    severities = [classify_collinearity(vif) for vif in (None, 5, 5.01, 10, 10.01)]
    assert severities == ["not computable", "none", "moderate", "moderate", "severe"]
