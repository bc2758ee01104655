"""Tests for scaling, binning, imputation and encoding, compared with NumPy and pandas where semantics match."""

import numpy as np
import pandas as pd
import pytest

from partyframe.operators.binning import fit_equal_width_bins, fit_quantile_bins
from partyframe.operators.encoding import fit_label_encoder, fit_onehot_encoder
from partyframe.operators.filling import fit_filler
from partyframe.operators.scaling import fit_minmax_scaler, fit_standard_scaler
from partyframe.plans import joins
from tests.support import INF, NAN, assert_rows, make_column_df, table, collect_column

MISSING = [None, NAN, INF, -INF]
NUMERIC_OPERATORS = [
    fit_standard_scaler,
    fit_minmax_scaler,
    fit_equal_width_bins,
    fit_quantile_bins,
    fit_filler,
]


@pytest.fixture
def transformed(spark):
    def fit_and_transform(fit, values, data_type="double", **options):
        df = make_column_df(spark, values, data_type)
        return collect_column(fit(df, ["x"], **options).transform(df))

    return fit_and_transform


@pytest.mark.parametrize("with_mean", [True, False])
@pytest.mark.parametrize("with_std", [True, False])
def test_standard_scaling(transformed, with_mean, with_std):
    values = np.array([0.0, 1.0, 4.0, -7.5, 1e3])
    expected = (values - with_mean * values.mean()) / (values.std() if with_std else 1)
    actual = transformed(
        fit_standard_scaler, [*values, *MISSING], with_mean=with_mean, with_std=with_std
    )
    assert actual == pytest.approx([*expected, *[None] * 4])


def test_minmax_scaler_maps_extremes_to_exact_range_bounds(transformed):
    assert transformed(fit_minmax_scaler, [3, 1, None, 2], "int") == [
        1.0,
        0.0,
        None,
        0.5,
    ]
    assert transformed(
        fit_minmax_scaler, [1.7e308, -1.7e308, INF], feature_range=(-0.1, 0.3)
    ) == [0.3, -0.1, None]


@pytest.mark.parametrize(
    "feature_range",
    [(1, 1), (2, 1), (0,), (0, 1, 2), ("0", "1"), (0, INF), (False, True), 1],
)
def test_rejects_invalid_feature_range(spark, feature_range):
    with pytest.raises(ValueError, match="feature_range"):
        fit_minmax_scaler(make_column_df(spark, []), ["x"], feature_range)


@pytest.mark.parametrize(
    ("fit", "expected"), list(zip(NUMERIC_OPERATORS, [0.0, 0.0, 2, None, 0.1]))
)
def test_constant_column_is_unaffected_by_summation_rounding_error(
    transformed, fit, expected
):
    assert transformed(fit, [0.1] * 37) == [expected] * 37


@pytest.mark.parametrize("fit", NUMERIC_OPERATORS)
def test_numeric_operators_handle_all_missing_and_empty_columns(transformed, fit):
    assert transformed(fit, MISSING) == [None] * 4
    assert transformed(fit, []) == []


@pytest.mark.parametrize("fit", NUMERIC_OPERATORS)
def test_numeric_operators_reject_string_columns(spark, fit):
    with pytest.raises(ValueError, match="not numeric"):
        fit(make_column_df(spark, ["1"], "string"), ["x"])


@pytest.mark.parametrize("n_bins", [1, 4, 7])
def test_bins_match_pandas(transformed, n_bins):
    rng = np.random.default_rng(n_bins)
    values = np.where(rng.random(500) < 0.5, 0, rng.lognormal(size=500))
    assert transformed(fit_equal_width_bins, values, n_bins=n_bins) == list(
        pd.cut(values, n_bins, labels=False)
    )
    quantile_bins = pd.qcut(values, n_bins, labels=False, duplicates="drop")
    assert transformed(fit_quantile_bins, values, n_bins=n_bins) == list(quantile_bins)


@pytest.mark.parametrize("fit", [fit_equal_width_bins, fit_quantile_bins])
def test_value_on_bin_edge_falls_into_lower_bin(transformed, fit):
    assert transformed(fit, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) == [0, 0, 1, 2, 3, 4]
    assert transformed(fit, [-7, 0, 7, 14, 21, 28, None], "int") == [
        0,
        0,
        1,
        2,
        3,
        4,
        None,
    ]


def test_equal_width_bins_are_exact_beyond_double_precision(transformed):
    assert transformed(
        fit_equal_width_bins, [2**60 + offset for offset in range(6)], "long"
    ) == [0, 0, 1, 2, 3, 4]


def test_out_of_range_values_are_clipped_to_outer_bins(spark):
    bins = fit_equal_width_bins(make_column_df(spark, [0.0, 3.0]), ["x"], n_bins=3)
    binned_df = bins.transform(make_column_df(spark, [-5.0, 2.5, 99.0]))
    assert collect_column(binned_df) == [0, 2, 2]
    assert_rows(
        bins.sizes(binned_df),
        [("x", 0, 0.0, 1.0, 1), ("x", 1, 1.0, 2.0, 0), ("x", 2, 2.0, 3.0, 2)],
    )


@pytest.mark.parametrize("n_bins", [0, -1, 2.5, "5", True])
def test_rejects_invalid_n_bins(spark, n_bins):
    with pytest.raises(ValueError, match="n_bins"):
        fit_quantile_bins(make_column_df(spark, []), ["x"], n_bins)


@pytest.mark.parametrize(
    ("strategy", "fill"),
    [("mean", 5.0), ("median", 4.0), ("mode", 1.0), ("constant", -1.0)],
)
def test_imputes_missing_values(transformed, strategy, fill):
    values = [6.0, 6.0, 1.0, 1.0, 2.0, 14.0]
    assert (
        transformed(fit_filler, values + MISSING * 2, strategy=strategy, fill_value=-1)
        == values + [fill] * 8
    )


def test_mode_imputation_breaks_ties_by_smallest_string(transformed):
    values = ["b", "b", "B", "B", "", "nan", None, None, None]
    assert transformed(fit_filler, values, "string", strategy="mode") == [
        *values[:6],
        "B",
        "B",
        "B",
    ]


def test_fractional_fill_value_widens_integer_column(transformed):
    assert transformed(
        fit_filler, [1, None], "int", strategy="constant", fill_value=0.5
    ) == [1.0, 0.5]


@pytest.mark.parametrize(
    ("strategy", "value"), [("average", 0), ("constant", None), ("constant", "none")]
)
def test_rejects_invalid_imputation_strategy_or_fill_value(spark, strategy, value):
    with pytest.raises(ValueError, match="strategy|fill_value"):
        fit_filler(make_column_df(spark, []), ["x"], strategy, value)


def test_label_encoder_orders_classes_by_code_point(transformed):
    labels = ["", " a", "B", "a", "nan", "z", "￿", "😀"]
    assert transformed(fit_label_encoder, [*labels, None], "string") == [*range(8), 4]
    assert transformed(fit_label_encoder, [2, 10, None, 2], "int") == [1, 0, 2, 1]


def test_label_encoder_assigns_same_codes_above_broadcast_threshold(
    spark, monkeypatch, shuffles_only
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    labels = [f"c{index}" if index % 3 else "common" for index in range(3000)]
    codes = {label: code for code, label in enumerate(sorted(set(labels)))}
    df = make_column_df(spark, labels, "string")
    encoder = fit_label_encoder(df, ["x"])
    assert collect_column(encoder.transform(df)) == [codes[label] for label in labels]
    assert_rows(
        encoder.classes, [("x", label, code, 2001) for label, code in codes.items()]
    )
    assert collect_column(
        encoder.transform(make_column_df(spark, ["unseen"], "string"))
    ) == [None]


@pytest.mark.parametrize(
    ("drop", "columns"),
    [
        (
            None,
            ["id", "one_only", "two_no", "two_yes", "three_a", "three_z", "three_nan"],
        ),
        ("first", ["id", "two_yes", "three_z", "three_nan"]),
        ("if_binary", ["id", "one_only", "two_yes", "three_a", "three_z", "three_nan"]),
    ],
)
def test_one_hot_columns(spark, drop, columns):
    rows = [
        ("only", 0, "yes", "z"),
        ("only", 1, "no", None),
        ("only", 2, "no", "nan"),
        ("only", 3, "no", "a"),
    ]
    df = table(spark, "one string, id int, two string, three string", rows)
    encoded_df = fit_onehot_encoder(df, ["one", "two", "three"], drop).transform(df)
    assert encoded_df.columns == columns
    assert collect_column(encoded_df, "two_yes") == [1, 0, 0, 0] and collect_column(
        encoded_df, "three_nan"
    ) == [0, 1, 1, 0]


def test_one_hot_column_names_preserve_case_and_special_characters(spark):
    categories = sorted(
        ["Rome", "rome", "a.b", "a,b", "`", "'", "", "${spark.app.name}"]
    )
    df = make_column_df(spark, categories, "string")
    encoded_df = fit_onehot_encoder(df, ["x"]).transform(df)
    assert encoded_df.columns == ["id", *(f"x_{category}" for category in categories)]
    assert_rows(
        encoded_df, [(index, *row) for index, row in enumerate(np.eye(8).tolist())]
    )


def test_one_hot_encoder_rejects_too_many_categories_and_name_collisions(spark):
    df = make_column_df(spark, ["a", "b", "c"], "string")
    with pytest.raises(ValueError, match="more than 2 categories"):
        fit_onehot_encoder(df, ["x"], max_columns=2)
    with pytest.raises(ValueError, match="x_b"):
        fit_onehot_encoder(df.withColumnRenamed("id", "x_b"), ["x"])
