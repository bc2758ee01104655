"""Preprocessing jobs that transform columns of `input_data` and write each party's table to `output_data`."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from partyframe.functions.columns import numeric_columns
from partyframe.jobs.config import JobConfig
from partyframe.jobs.tables import (
    deliver_tables,
    identifying_columns,
    output_format,
    read_joint_table,
    materialize_if_needed,
)
from partyframe.operators.alignment import JointTable
from partyframe.operators.binning import (
    DEFAULT_BINS,
    Bins,
    fit_equal_width_bins,
    fit_quantile_bins,
)
from partyframe.operators.encoding import (
    MAX_INDICATOR_COLUMNS,
    SparseOneHotEncoder,
    fit_label_encoder,
    fit_onehot_encoder,
    fit_sparse_onehot_encoder,
)
from partyframe.operators.filling import fit_filler
from partyframe.operators.fitted import Transformer
from partyframe.operators.scaling import fit_minmax_scaler, fit_standard_scaler
from partyframe.sources.delivery import OutputCommitter


def prepare[T: Transformer](
    spark: SparkSession,
    config: JobConfig,
    fit: Callable[[DataFrame, list[str]], T],
    columns_field: str,
    default_columns: Callable[[DataFrame], list[str]] | None = None,
    as_categories: bool = False,
    also_deliver: Callable[
        [T, JointTable, OutputCommitter], dict[str, Any]
    ] = lambda *_: {},
) -> tuple[T, dict[str, Any]]:
    """Fit a transformer on the joint table and write each party's transformed table.

    Returns the fitted transformer and a report listing the transformed columns under `columns_field`.
    The `columns` setting is required unless `default_columns` is provided to select them.
    `as_categories` skips type inference for these columns to preserve their raw strings.
    `also_deliver` is a callback that can write additional outputs and return extra report fields.
    """
    config.require_same_parties("input_data", "output_data")
    inputs = config.paths("input_data")
    outputs = config.paths("output_data")
    file_format = output_format(config)
    columns = (
        None
        if default_columns and not config.has("columns")
        else config.names("columns")
    )
    joint = read_joint_table(
        spark,
        config,
        "input_data",
        columns,
        keep_order=True,
        as_categories=as_categories,
    )
    if columns is None:
        columns = [
            name
            for name in default_columns(joint.frame)
            if name not in identifying_columns(config, joint)
        ]
    if key_columns := [name for name in columns if name in joint.keys]:
        raise ValueError(f"key columns cannot be transformed: {key_columns}")

    with (
        materialize_if_needed(joint, joint.frame),
        OutputCommitter(spark, inputs.values()) as committer,
    ):
        transformer = fit(joint.frame, columns)
        party_dfs = {
            party: joint.part(party, transformer.transform) for party in inputs
        }
        row_counts = deliver_tables(committer, party_dfs, outputs, file_format)
        extra_fields = also_deliver(transformer, joint, committer)
    if config.on_fit:
        config.on_fit(transformer)
    report = {
        "output_paths": outputs,
        columns_field: columns,
        "output_rows": row_counts,
        "parties": list(inputs),
    }
    return transformer, report | extra_fields


def run_standard_scaler(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Standardize `columns` (default: all numeric columns). `with_mean` and `with_std` default to true."""
    options = {
        name: config.flag(name, default=True) for name in ("with_mean", "with_std")
    }
    _, result = prepare(
        spark,
        config,
        partial(fit_standard_scaler, **options),
        "scaled_columns",
        numeric_columns,
    )
    return result | options


def run_minmax_scaler(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Rescale `columns` (default: all numeric columns) to `feature_range` (default: [0, 1])."""
    options = {"feature_range": config.optional("feature_range", default=[0, 1])}
    _, result = prepare(
        spark,
        config,
        partial(fit_minmax_scaler, **options),
        "scaled_columns",
        numeric_columns,
    )
    return result | options


def run_label_encoder(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Encode the values of `columns` as integer labels."""
    return prepare(
        spark, config, fit_label_encoder, "encoded_columns", as_categories=True
    )[1]


def run_onehot_encoder(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """One-hot encode `columns`. `drop` may be `first` or `if_binary`.

    Each category becomes an indicator column, so `max_columns` guards against high-cardinality
    inputs such as IDs. The limit does not apply with `sparse`: each value is replaced with the index
    of its active indicator, and each party's indicator lookup table is written to `indicator_output`.
    """
    drop = None if config.optional("drop") == "none" else config.optional("drop")
    if config.flag("sparse"):
        return _run_sparse_onehot_encoder(spark, config, drop) | {"drop": drop}
    max_columns = int(
        config.positive_number("max_columns", default=MAX_INDICATOR_COLUMNS)
    )
    fit = partial(fit_onehot_encoder, drop=drop, max_columns=max_columns)
    encoder, result = prepare(spark, config, fit, "encoded_columns", as_categories=True)
    return result | {
        "drop": drop,
        "new_columns": {
            name: encoder.indicator_names(name) for name in encoder.categories
        },
    }


def run_equal_width_binning(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Replace the values of `columns` with bin indices, using `n_bins` (or `bin_num`) equal-width bins."""
    return _run_binning(spark, config, fit_equal_width_bins, "equal_width")


def run_quantile_binning(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Replace the values of `columns` with quantile bin indices. Quantiles are exact unless `approximate` is set."""
    return _run_binning(
        spark,
        config,
        partial(fit_quantile_bins, approximate=config.flag("approximate")),
        "quantile",
    )


def run_fillna(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Impute missing values in `columns` using `strategy` (or `method`).

    The `constant` strategy takes a `fill_value` (or `value`). `columns` defaults to all columns
    that the strategy supports.
    """
    strategy = config.optional("strategy", "method", default="mean")
    fill_value = config.optional("fill_value", "value")

    def get_fillable_columns(df: DataFrame) -> list[str]:
        numeric_names = numeric_columns(df)
        if strategy == "constant" and isinstance(fill_value, dict):
            return list(fill_value)
        if strategy == "constant" and isinstance(fill_value, str):
            return [name for name, data_type in df.dtypes if data_type == "string"]
        return df.columns if strategy == "mode" else numeric_names

    fit = partial(fit_filler, strategy=strategy, fill_value=fill_value)
    return prepare(spark, config, fit, "filled_columns", get_fillable_columns)[1] | {
        "strategy": strategy
    }


def _run_sparse_onehot_encoder(
    spark: SparkSession, config: JobConfig, drop: str | None
) -> dict[str, Any]:
    config.require_same_parties("input_data", "indicator_output")
    paths = config.paths("indicator_output")

    def write_indicators(
        encoder: SparseOneHotEncoder, joint: JointTable, committer: OutputCommitter
    ) -> dict[str, Any]:
        indicator_dfs = {
            party: encoder.indicators.filter(
                col("column_name").isin(*joint.layouts[party])
            )
            for party in paths
        }
        row_counts = deliver_tables(
            committer, indicator_dfs, paths, output_format(config)
        )
        return {"indicator_output": paths, "n_indicators": sum(row_counts.values())}

    fit = partial(fit_sparse_onehot_encoder, drop=drop)
    return prepare(
        spark,
        config,
        fit,
        "encoded_columns",
        as_categories=True,
        also_deliver=write_indicators,
    )[1]


def _run_binning(
    spark: SparkSession, config: JobConfig, fit: Callable[..., Bins], binning_type: str
) -> dict[str, Any]:
    n_bins = config.optional("n_bins", "bin_num", default=DEFAULT_BINS)
    bins, result = prepare(spark, config, partial(fit, n_bins=n_bins), "binned_columns")
    bin_edges = {
        name: [float(edge) for edge in edges] for name, edges in bins.edges.items()
    }
    return result | {
        "n_bins": n_bins,
        "binning_type": binning_type,
        "bin_edges": bin_edges,
    }
