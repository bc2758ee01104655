import random

import pytest

from partyframe.operators.intersection import (
    estimate_overlaps,
    intersect,
    intersection_report,
    key_sort_columns,
    profile_key_quality,
)
from partyframe.operators.parties import Party
from partyframe.plans import joins
from tests.support import (
    assert_rows,
    make_column_df,
    partition_sizes,
    table,
    collect_column,
)


def party(spark, keys, data_type="string"):
    return Party(make_column_df(spark, keys, data_type), ["x"], "id")


def test_keys_match_exactly_and_duplicates_do_not_fan_out(spark):
    parties = {
        "left": party(spark, ["a", "a", "B", " c", "é", None, "", "only left"]),
        "right": party(
            spark, ["a", "a", "a", "b", "c", "e\N{COMBINING ACUTE ACCENT}", None, ""]
        ),
    }
    assert collect_column(intersect(parties, "left")) == ["a", "a", ""]
    assert collect_column(intersect(parties, "right")) == ["a", "a", "a", ""]


@pytest.mark.parametrize("hot_rows", [2, joins.HOT_KEY_ROWS])
def test_intersects_four_parties_on_differently_named_composite_keys(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_rows)
    rng = random.Random(4)
    values = ["a", "ab", "b", "", None]
    rows_by_party = {
        name: [(index, *rng.choices(values, k=2)) for index in range(40)]
        for name in "pqrs"
    }
    parties = {
        name: Party(
            table(spark, f"row int, {name}1 string, {name}2 string", rows),
            [f"{name}1", f"{name}2"],
        )
        for name, rows in rows_by_party.items()
    }
    common_keys = set.intersection(
        *(
            {row[1:] for row in rows if None not in row}
            for rows in rows_by_party.values()
        )
    )
    assert 0 < len(common_keys) < 16
    for receiver in "ps":
        assert_rows(
            intersect(parties, receiver),
            [row for row in rows_by_party[receiver] if row[1:] in common_keys],
        )


def test_mixed_type_keys_compare_as_strings(spark):
    parties = {
        "text": party(spark, ["007", "7", "8.0", "x"]),
        "numbers": party(spark, [7, 8], "int"),
    }
    assert collect_column(intersect(parties, "text")) == ["7"]
    assert collect_column(intersect(parties, "numbers")) == [7]


def test_mixed_type_keys_sort_as_strings(spark):
    parties = {
        "text": party(spark, ["9", "10"]),
        "numbers": party(spark, [9, 10], "int"),
    }
    for name in parties:
        rows = (
            intersect(parties, name).orderBy(*key_sort_columns(parties, name)).collect()
        )
        assert [str(row.x) for row in rows] == ["10", "9"]


def test_sort_splits_hot_key_across_partitions(spark, shuffles_only):
    skewed_party = Party(spark.range(8000).selectExpr("'house' as key", "id"), ["key"])
    assert (
        max(
            partition_sizes(
                skewed_party.frame.orderBy(
                    *key_sort_columns({"only": skewed_party}, "only")
                )
            )
        )
        < 2000
    )


def test_key_quality_profile_counts_nulls_and_duplicates(spark):
    parties = {
        "clean": party(spark, ["a", "A", ""]),
        "dirty": party(spark, [*"aaabbc", None]),
        "no": party(spark, []),
    }
    expected = [
        ("clean", 3, 0, 3, 0, 0, True),
        ("dirty", 7, 1, 3, 2, 3, False),
        ("no", 0, 0, 0, 0, 0, True),
    ]
    assert_rows(profile_key_quality(parties), expected)


def test_reports_intersection_size_only_to_receivers(spark):
    parties = {
        "left": party(spark, ["a", "a", "b", None]),
        "right": party(spark, ["a", "c", None]),
    }
    assert_rows(
        intersection_report(parties, ["left"]), [("left", 4, 2), ("right", 3, -1)]
    )


def test_overlaps_of_large_key_sets_are_estimated_within_three_percent(spark):
    ranges = {"a": (0, 400_000), "b": (300_000, 600_000), "none": (0, 0)}
    parties = {
        name: Party(spark.range(*bounds).union(spark.range(*bounds)), ["id"])
        for name, bounds in ranges.items()
    }
    estimates = {row[:2]: row[2:] for row in estimate_overlaps(parties).collect()}
    assert estimates["a", "b"] == pytest.approx((400_000, 300_000, 100_000), rel=0.03)
    assert estimates["a", "none"] == (estimates["a", "b"][0], 0, 0)


def test_rejects_invalid_party_configuration(spark):
    valid_party = party(spark, ["a"])
    with pytest.raises(ValueError, match="at least two"):
        intersect({"left": valid_party}, "left")
    with pytest.raises(ValueError, match="same number of key columns"):
        intersect(
            {"left": valid_party, "right": Party(valid_party.frame, ["x", "id"])},
            "left",
        )
    with pytest.raises(ValueError, match="receiver 'third'"):
        intersect({"left": valid_party, "right": valid_party}, "third")
    with pytest.raises(ValueError, match="unknown columns.*uid"):
        Party(valid_party.frame, ["uid"])
