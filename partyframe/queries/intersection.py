"""Set intersection (PSI) queries across parties, with key quality checks and reports."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from partyframe.jobs.tables import deliver_tables
from partyframe.operators.intersection import (
    estimate_overlaps,
    intersect,
    intersection_report,
    key_sort_columns,
    profile_key_quality,
)
from partyframe.plans.ordering import sort_with_row_index
from partyframe.queries.dataset import (
    KEYS,
    MODEL_PARTIES,
    PARTIES,
    ROW_NUMBER_COLUMNS,
    Dataset,
    union_with_source,
)
from partyframe.session import map_concurrently
from partyframe.sources.delivery import OutputCommitter
from partyframe.sources.tables import read_table


def psi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lender's rows whose key exists in the label owner's table, sorted by key."""
    return _run_intersection(
        Dataset(spark, data_dir), MODEL_PARTIES, receiver="party_a", sort=True
    )["party_a"]


def psi_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lender's rows that match a carrier record on the composite key of entity and month."""
    join_keys = {"party_a": ["uid", "a_month"], "party_c": ["id", "c_month"]}
    matched_df = _run_intersection(
        Dataset(spark, data_dir), list(join_keys), keys=join_keys, receiver="party_a"
    )["party_a"]
    return matched_df.select("a_row", "uid", "a_month", "age", "income", "city")


def psi_renamed_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the carrier's rows whose `id`, a skewed join key, matches a `uid` in the label owner's table."""
    return _run_intersection(
        Dataset(spark, data_dir), ["party_b", "party_c"], receiver="party_c"
    )["party_c"]


def psi_three_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the label owner's rows whose key exists in all three parties' tables."""
    matched_df = _run_intersection(
        Dataset(spark, data_dir), PARTIES, receiver="party_b"
    )["party_b"]
    return matched_df.select("b_row", "uid", "education_years", "occupation", "label")


def psi_broadcast_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect the lender and carrier tables with no receiver set, so each party gets its own matching rows."""
    matches_by_party = _run_intersection(
        Dataset(spark, data_dir), ["party_a", "party_c"]
    )
    return union_with_source(
        {
            party: df.selectExpr(
                f"{ROW_NUMBER_COLUMNS[party]} as row_no", f"{KEYS[party]} as match_key"
            )
            for party, df in matches_by_party.items()
        }
    )


def psi_sorted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number both parties' matching rows so that their output files have the same key order."""
    data = Dataset(spark, data_dir)
    parties = data.parties(MODEL_PARTIES)

    def get_sorted_matches(party: str) -> DataFrame:
        return sort_with_row_index(
            intersect(parties, party), key_sort_columns(parties, party), "place"
        )

    matches = map_concurrently(spark, parties, get_sorted_matches)
    with OutputCommitter(spark) as committer:
        deliver_tables(
            committer,
            {party: df.drop("place") for party, df in matches.items()},
            data.outputs("common"),
        )
    return union_with_source(
        {
            party: df.selectExpr(
                f"{ROW_NUMBER_COLUMNS[party]} as row_no",
                "uid",
                "place + 1 as sort_position",
            )
            for party, df in matches.items()
        }
    )


def psi_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each party's null and duplicate keys, which would fail the intersection pre-check."""
    return profile_key_quality(Dataset(spark, data_dir).parties())


def psi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each party's row count, with the intersection count for the receiver (the carrier) only."""
    return intersection_report(Dataset(spark, data_dir).parties(), ["party_c"])


def psi_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key overlap for each pair of parties without the cost of a full intersection."""
    return estimate_overlaps(Dataset(spark, data_dir).parties())


def _run_intersection(
    data: Dataset, parties: Sequence[str], **settings: Any
) -> dict[str, DataFrame]:
    paths = {
        "input_paths": data.inputs(parties),
        "output_paths": data.outputs("common", parties),
    }
    result = data.run("psi", parties, **paths, **settings)
    return {
        party: read_table(data.spark, path)
        for party, path in result["output_paths"].items()
    }
