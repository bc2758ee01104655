"""Set intersection: find a party's rows whose join key is present in every party.

Keys are compared column by column for exact equality. A key containing a null never matches.
Duplicate keys are preserved in the receiver's rows and never cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from partyframe.functions.columns import column, to_columns, hash_sql, select_columns
from partyframe.operators.parties import (
    Party,
    check_keys,
    all_not_null_sql,
    key_types_differ,
)
from partyframe.plans.joins import lookup_join
from partyframe.plans.sketches import merge_shard

# 2^16 entries give a theta sketch a standard error of 0.4%.
_THETA_LOG_SIZE = 16


def intersect(parties: Mapping[str, Party], receiver: str) -> DataFrame:
    """Return the receiver's rows whose key is present in every other party, keeping all columns."""
    check_keys(parties)
    _check_receivers(parties, [receiver])
    receiver_party = parties[receiver]
    cast_to_string = key_types_differ(parties)
    key_names = _key_names(parties) if cast_to_string else list(receiver_party.keys)
    rows = (
        receiver_party.frame.select(
            "*", *receiver_party.key_values(key_names, cast_to_string)
        )
        if cast_to_string
        else receiver_party.frame
    )
    common_keys = _common_keys(
        (party for name, party in parties.items() if name != receiver),
        key_names,
        cast_to_string,
    )
    matched = lookup_join(
        rows.filter(all_not_null_sql(key_names)), common_keys, key_names, "left_semi"
    )
    return select_columns(matched, receiver_party.frame.columns)


def key_sort_columns(parties: Mapping[str, Party], receiver: str) -> list[Column]:
    """Return sort columns that give every receiver's intersection the same key order.

    The last column is a tiebreaker that lets a skewed key span multiple tasks.
    """
    party, keys = parties[receiver], to_columns(parties[receiver].keys)
    if key_types_differ(parties):
        keys = [key.cast("string") for key in keys]
    tiebreaker = (
        column(party.order) if party.order else expr(hash_sql(party.frame.columns))
    )
    return [*keys, tiebreaker]


def profile_key_quality(parties: Mapping[str, Party]) -> DataFrame:
    """Count rows and null, distinct and duplicate keys per party. `passed` requires unique, non-null keys."""
    count_columns = ["row_count", "null_keys", "distinct_keys", "repeated_keys"]
    return _compute_key_counts(parties).selectExpr(
        "party",
        *count_columns,
        "row_count - null_keys - distinct_keys as surplus_rows",
        "null_keys = 0 and repeated_keys = 0 as passed",
    )


def intersection_report(
    parties: Mapping[str, Party], receivers: Collection[str]
) -> DataFrame:
    """Return each party's `original_count` and `intersection_count` (-1 for non-receivers)."""
    _check_receivers(parties, receivers)
    intersection_count = when(
        col("party").isin(*receivers), col("matched_rows")
    ).otherwise(-1)
    return _compute_key_counts(parties).select(
        "party",
        col("row_count").alias("original_count"),
        intersection_count.alias("intersection_count"),
    )


def estimate_overlaps(parties: Mapping[str, Party]) -> DataFrame:
    """Estimate distinct and common key counts for each pair of parties, shuffling only sketches."""
    key_names = _key_names(parties)
    keys = _union_party_keys(parties).filter(all_not_null_sql(key_names))
    shard_sketches = (
        keys.select("party_no", merge_shard(), xxhash64(*key_names).alias("hash"))
        .groupBy("party_no", "_shard")
        .agg(theta_sketch_agg("hash", _THETA_LOG_SIZE).alias("sketch"))
    )
    sketches = shard_sketches.agg(
        *[
            theta_union_agg(
                when(col("party_no") == index, col("sketch")), _THETA_LOG_SIZE
            ).alias(f"s{index}")
            for index in range(len(parties))
        ]
    )
    sketch_by_party = {name: col(f"s{index}") for index, name in enumerate(parties)}
    pairs = [
        struct(
            lit(x).alias("party_x"),
            lit(y).alias("party_y"),
            theta_sketch_estimate(sketch_by_party[x]).alias("keys_x"),
            theta_sketch_estimate(sketch_by_party[y]).alias("keys_y"),
            theta_sketch_estimate(
                theta_intersection(sketch_by_party[x], sketch_by_party[y])
            ).alias("common_keys"),
        )
        for x, y in combinations(sorted(parties), 2)
    ]
    estimates = sketches.select(inline(array(*pairs)))
    return estimates.withColumn("common_keys", least("common_keys", "keys_x", "keys_y"))


def _check_receivers(parties: Mapping[str, Party], receivers: Iterable[str]) -> None:
    for receiver in receivers:
        if receiver not in parties:
            raise ValueError(
                f"receiver {receiver!r} is not one of the parties {list(parties)}"
            )


def _key_names(parties: Mapping[str, Party]) -> list[str]:
    check_keys(parties)
    return [f"_key{index}" for index in range(len(next(iter(parties.values())).keys))]


def _common_keys(
    parties: Iterable[Party], key_names: list[str], cast_to_string: bool
) -> DataFrame:
    # The key sets are co-partitioned after `distinct`, so joining them needs no extra shuffle.
    key_sets = [
        party.frame.select(*party.key_values(key_names, cast_to_string)).distinct()
        for party in parties
    ]
    return reduce(
        lambda left, right: left.join(right, key_names, "left_semi"), key_sets
    )


def _union_party_keys(parties: Mapping[str, Party]) -> DataFrame:
    key_names = _key_names(parties)
    cast_to_string = key_types_differ(parties)
    return reduce(
        DataFrame.union,
        [
            party.frame.select(
                lit(index).alias("party_no"),
                *party.key_values(key_names, cast_to_string),
            )
            for index, party in enumerate(parties.values())
        ],
    )


def _compute_key_counts(parties: Mapping[str, Party]) -> DataFrame:
    """Compute all counts needed by the reports with one shuffle of pre-aggregated keys."""
    key_names = _key_names(parties)
    count_columns = [f"rows{index}" for index in range(len(parties))]
    counts_per_key = (
        _union_party_keys(parties)
        .groupBy(*key_names)
        .agg(
            *[
                expr(f"count_if(party_no = {index}) as {count_col}")
                for index, count_col in enumerate(count_columns)
            ]
        )
        .selectExpr(
            *count_columns,
            f"{all_not_null_sql(key_names)} as complete",
            f"least({', '.join(count_columns)}) > 0 as everywhere",
        )
    )
    summaries = [
        struct(
            lit(party).alias("party"),
            expr(f"coalesce(sum({count_col}), 0) as row_count"),
            expr(
                f"coalesce(sum({count_col}) filter (where not complete), 0) as null_keys"
            ),
            expr(f"count_if(complete and {count_col} > 0) as distinct_keys"),
            expr(f"count_if(complete and {count_col} > 1) as repeated_keys"),
            expr(
                f"coalesce(sum({count_col}) filter (where complete and everywhere), 0) as matched_rows"
            ),
        )
        for party, count_col in zip(parties, count_columns)
    ]
    return counts_per_key.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )
