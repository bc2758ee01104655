"""Scaling, encoding, binning and imputation. The `_job` queries run on the joined table and write files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from partyframe.functions.columns import array_sql, numeric_columns, quoted
from partyframe.jobs.tables import deliver_tables
from partyframe.operators.alignment import align_parties
from partyframe.operators.binning import fit_quantile_bins
from partyframe.operators.encoding import ONE_HOT_SUFFIX, fit_label_encoder
from partyframe.operators.filling import fit_filler
from partyframe.operators.fitted import Transformer
from partyframe.operators.scaling import fit_minmax_scaler, fit_standard_scaler
from partyframe.plans.joins import dimension_join, measured
from partyframe.queries.dataset import (
    LABEL_PARTY,
    MODEL_PARTIES,
    PROFILE_COLUMNS,
    USAGE_COLUMNS,
    Dataset,
)
from partyframe.session import case_sensitive_columns
from partyframe.sources.delivery import OutputCommitter


def standard_scaler_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize four columns across two parties and write one output file per party."""
    return _fit_and_transform(
        Dataset(spark, data_dir), "standard_scaler", PROFILE_COLUMNS
    )


def standard_scaler_no_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the carrier's usage columns to unit variance without centring, so that zeros stay zero."""
    usage_df = Dataset(spark, data_dir).table("party_c").select("c_row", *USAGE_COLUMNS)
    return fit_standard_scaler(usage_df, USAGE_COLUMNS, with_mean=False).transform(
        usage_df
    )


def standard_scaler_no_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-centre three of the label owner's columns without scaling them."""
    columns = ["education_years", "work_years", "spend"]
    df = Dataset(spark, data_dir).table("party_b").select("b_row", *columns)
    return fit_standard_scaler(df, columns, with_std=False).transform(df)


def standard_scaler_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all of the lender's numeric columns, the default when a request specifies no columns."""
    data = Dataset(spark, data_dir)
    result = _run_preparation_job(
        data, "standard_scaler", ["party_a"], output_format="parquet"
    )
    return data.delivered(result["output_paths"]).select(
        "a_row", "uid", *result["scaled_columns"], "city"
    )


def minmax_scaler_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale four columns across two parties to [0, 1] and write one output file per party."""
    return _fit_and_transform(
        Dataset(spark, data_dir), "minmax_scaler", PROFILE_COLUMNS
    )


def minmax_scaler_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all of the carrier's numeric columns to [-1, 1]."""
    df = Dataset(spark, data_dir).table("party_c")
    columns = numeric_columns(df, exclude=["c_row"])
    return fit_minmax_scaler(df, columns, feature_range=(-1, 1)).transform(
        df.select("c_row", *columns)
    )


def label_encoder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode four categorical columns across two parties and write one output file per party."""
    return _fit_and_transform(
        Dataset(spark, data_dir),
        "label_encoder",
        ["gender", "city", "education", "occupation"],
    )


def label_encoder_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class-to-code mappings for three columns, one with cardinality close to the row count."""
    df = Dataset(spark, data_dir).table("party_b")
    return fit_label_encoder(df, ["employer", "occupation", "work_years"]).classes


def onehot_encoder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode four categorical columns across two parties, with one indicator per category."""
    return _run_one_hot_encoding(
        Dataset(spark, data_dir),
        MODEL_PARTIES,
        "uid",
        ["gender", "city", "education", "occupation"],
    )


def onehot_sparse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode employer and occupation at any cardinality, returning only the non-zero indicators."""
    data = Dataset(spark, data_dir)
    columns = ["employer", "occupation"]
    parties = [LABEL_PARTY]
    sparse_settings = {
        "sparse": True,
        "indicator_output": data.outputs("indicators", parties),
        "output_format": "parquet",
    }
    result = _run_preparation_job(
        data, "onehot_encoder", parties, columns=columns, **sparse_settings
    )
    name_lookup = measured(
        data.delivered(result["indicator_output"]).select("number", "name")
    )
    index_columns = [f"{column}{ONE_HOT_SUFFIX}" for column in columns]
    df = data.delivered(result["output_paths"]).select("b_row", *index_columns)
    for column, index_column in zip(columns, index_columns):
        df = dimension_join(
            df,
            replace(name_lookup, frame=name_lookup.frame.toDF(index_column, column)),
            [index_column],
            "inner",
        )
    return df.selectExpr(
        "b_row",
        f"{result['n_indicators']}L as n_indicators",
        f"array({', '.join(index_columns)}) as hot_indices",
        f"array({', '.join(columns)}) as hot_columns",
    )


def onehot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode, dropping each column's first category to avoid collinearity."""
    columns = ["education", "occupation", "insured", "market"]
    return _run_one_hot_encoding(
        Dataset(spark, data_dir), ["party_b"], "b_row", columns, drop="first"
    )


def onehot_if_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode, using a single indicator for columns with exactly two categories."""
    columns = ["insured", "education", "market"]
    return _run_one_hot_encoding(
        Dataset(spark, data_dir), ["party_b"], "b_row", columns, drop="if_binary"
    )


def equal_width_binning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize four columns across two parties into five equal-width bins."""
    return _fit_and_transform(
        Dataset(spark, data_dir), "equal_width_binning", PROFILE_COLUMNS
    )


def quantile_binning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize four columns across two parties into exact quintile bins."""
    return _fit_and_transform(
        Dataset(spark, data_dir),
        "quantile_binning",
        ["age", "income", "overdue_count", "work_years"],
    )


def quantile_binning_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize the carrier's usage into ten approximate quantile bins and return their edges and row counts."""
    data = Dataset(spark, data_dir)
    df = data.table("party_c")
    paths = data.outputs("binned", ["party_c"])
    binner = fit_quantile_bins(df, USAGE_COLUMNS, n_bins=10, approximate=True)
    with OutputCommitter(spark) as committer:
        deliver_tables(committer, {"party_c": binner.transform(df)}, paths, "parquet")
    return binner.sizes(data.delivered(paths))


def fillna_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-impute four columns across two parties and write one output file per party."""
    return _fit_and_transform(
        Dataset(spark, data_dir),
        "fillna",
        ["income", "debt_ratio", "old_score", "work_years"],
    )


def fillna_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the carrier's missing usage values with each column's exact median."""
    usage_df = Dataset(spark, data_dir).table("party_c").select("c_row", *USAGE_COLUMNS)
    return fit_filler(usage_df, USAGE_COLUMNS, "median").transform(usage_df)


def fillna_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the lender's missing numeric and categorical values with each column's mode."""
    columns = ["age", "income", "debt_ratio", "old_score", "gender", "city"]
    df = Dataset(spark, data_dir).table("party_a").select("a_row", *columns)
    return fit_filler(df, columns, "mode").transform(df)


def fillna_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the carrier's missing usage with 0 and its missing tariffs with `none`."""
    df = Dataset(spark, data_dir).table("party_c").drop("id")
    fill_values = {**dict.fromkeys(USAGE_COLUMNS, 0), "tariff": "none"}
    return fit_filler(df, list(fill_values), "constant", fill_values).transform(df)


def _run_preparation_job(
    data: Dataset, task_type: str, parties: Sequence[str], **settings: Any
) -> dict[str, Any]:
    paths = {
        "input_data": data.inputs(parties),
        "output_data": data.outputs(task_type, parties),
    }
    return data.run(task_type, parties, **paths, **settings)


def _fit_transformer(
    data: Dataset, task_type: str, parties: Sequence[str], **settings: Any
) -> Transformer:
    transformers: list[Transformer] = []
    _run_preparation_job(
        data, task_type, parties, on_fit=transformers.append, **settings
    )
    return transformers[0]


def _fit_and_transform(data: Dataset, task_type: str, columns: list[str]) -> DataFrame:
    """Run a job and apply its fitted transformer to `columns` only, to avoid parsing the wide output files."""
    transformer = _fit_transformer(data, task_type, MODEL_PARTIES, columns=columns)
    return transformer.transform(data.joint().frame.select("uid", *columns))


def _run_one_hot_encoding(
    data: Dataset, parties: Sequence[str], key: str, columns: list[str], **settings: Any
) -> DataFrame:
    """Run one-hot encoding and pack the data-dependent columns into arrays of values and active indicator names."""
    encoder = _fit_transformer(
        data, "onehot_encoder", parties, columns=columns, **settings
    )
    categorical_df = align_parties(data.parties(parties)).frame.select(key, *columns)
    indicator_groups = [encoder.indicator_names(column) for column in columns]
    array_exprs = [
        f"array({', '.join(map(quoted, names))})::array<double>"
        for names in indicator_groups
    ]
    with case_sensitive_columns(data.spark):
        encoded_df = (
            encoder.transform(categorical_df)
            .selectExpr(key, *array_exprs)
            .toDF(key, *columns)
        )
    active_name_exprs = [
        f"get({array_sql(names, 'string')}, int(array_position({column}, 1D)) - 1)"
        for column, names in zip(columns, indicator_groups)
    ]
    return encoded_df.selectExpr(
        key,
        f"concat({', '.join(columns)}) as indicators",
        f"array_compact(array({', '.join(active_name_exprs)})) as hot_columns",
    )
