import pandas as pd
import pytest
from pyspark.errors import PythonException

from partyframe.operators.alignment import POSITION_COLUMN, align_parties
from partyframe.operators.parties import Party
from tests.support import NAN, assert_rows, table

LARGE_INT = 2**62 + 1


@pytest.fixture
def joint(spark):
    bank_rows = [
        (3, "u1", 30),
        (1, "u1", None),
        (2, "u2", 20),
        (4, None, 40),
        (5, "u5", 50),
    ]
    shop_rows = [
        ("u2", NAN, None),
        ("u1", None, LARGE_INT),
        (None, 1.0, 1),
        ("U5", 2.0, 2),
    ]
    return align_parties(
        {
            "bank": Party(
                table(spark, "row int, uid string, age int", bank_rows), ["uid"], "row"
            ),
            "shop": Party(
                table(spark, "customer string, spend double, points long", shop_rows),
                ["customer"],
            ),
        }
    )


def test_alignment_joins_first_row_per_key_from_each_party(joint):
    assert joint.frame.columns == ["uid", "row", "age", "spend", "points"]
    assert_rows(
        joint.frame, [("u1", 1, None, None, LARGE_INT), ("u2", 2, 20, NAN, None)]
    )
    assert joint.owners == {
        "row": "bank",
        "age": "bank",
        "spend": "shop",
        "points": "shop",
    }


def test_part_returns_only_party_columns_with_original_names(joint):
    assert joint.part("bank").columns == ["row", "uid", "age"]
    assert joint.select(["spend", "age"]).part("shop").columns == ["customer", "spend"]


def test_rejects_overlapping_non_key_columns(spark):
    party = Party(table(spark, "uid string, age int", []), ["uid"])
    with pytest.raises(ValueError, match=r"share \['age'\]"):
        align_parties({"bank": party, "shop": party})


def test_parties_without_keys_are_aligned_by_position(spark):
    left = Party(spark.range(500).selectExpr("id * 3 as a"), order="a")
    right = Party(spark.range(500).selectExpr("-id as b"), order="b")
    aligned_df = align_parties({"left": left, "right": right}).frame
    assert_rows(
        aligned_df.select(POSITION_COLUMN, "a", "b"),
        [(position, 3 * position, position - 499) for position in range(500)],
    )
    with pytest.raises(ValueError, match="equally many rows"):
        align_parties(
            {"left": left, "right": Party(right.frame.where("b < 0"), order="b")}
        )


def test_apply_reads_and_updates_only_target_party_columns(joint):
    def transform_batch(pdf):
        return pd.DataFrame(
            {"age": pdf["age"].fillna(0) / 2, "seen": " ".join(pdf.columns)}
        )

    result = joint.apply("bank", transform_batch, "age double, seen string")
    assert_rows(
        result.frame,
        [
            ("u1", 1, 0.0, None, LARGE_INT, "row uid age"),
            ("u2", 2, 10.0, NAN, None, "row uid age"),
        ],
    )
    assert result.part("bank").columns == ["row", "uid", "age", "seen"]


@pytest.mark.parametrize("schema", ["spend double", "uid string"])
def test_apply_rejects_writes_to_join_keys_or_other_party_columns(joint, schema):
    with pytest.raises(ValueError, match="may not change"):
        joint.apply("bank", lambda pdf: pdf, schema)


def test_apply_rejects_function_that_drops_rows(joint):
    with pytest.raises(PythonException, match="returned 0 rows"):
        joint.apply("bank", lambda pdf: pdf[:0], "age int").frame.collect()
