"""All input files in these tests are synthetic, including the malformed records."""

import pytest

from partyframe.jobs.catalog import run_job
from partyframe.jobs.uploads import assemble_by_position
from partyframe.sources.csv_records import read_csv_records
from tests.support import assert_rows, read_csv_folder


@pytest.fixture
def assemble(spark, tmp_path, outputs):
    def make_csv_records(filename, content):
        (tmp_path / filename).write_text(content)
        return read_csv_records(spark, str(tmp_path / filename)).typed(
            {content[0]: "double"}
        )

    def assemble_uploads(bank_csv, shop_csv):
        uploads = {
            "bank": make_csv_records("bank.csv", bank_csv),
            "shop": make_csv_records("shop.csv", shop_csv),
        }
        return assemble_by_position(spark, uploads, outputs("share"), outputs("bad"))

    return assemble_uploads


def test_malformed_records_keep_row_position_and_are_quarantined(
    spark, assemble, outputs
):
    assembled_df, report = assemble("a,b\n1,x\nten,y\n,\n", "c,d\n4\n5,v\n6,w\n")
    assert (
        report["quarantined"] == {"bank": 1, "shop": 1}
        and report["owners"]["d"] == "shop"
    )
    expected = [(1, 1.0, None, None), (2, None, 5.0, "number"), (3, None, 6.0, None)]
    assert_rows(assembled_df.select("row_no", "a", "c", "bank_problem"), expected)
    assert read_csv_folder(outputs("share")["bank"]) == [
        {"a": "1.0", "b": "x"},
        *[{"a": "", "b": ""}] * 2,
    ]
    assert_rows(
        spark.read.parquet(outputs("bad")["bank"]).drop("file"),
        [(2, "ten,y", "number")],
    )


def test_reports_row_count_mismatch_and_rejects_overlapping_columns(assemble, tmp_path):
    assembled_df, report = assemble("a\n1\n", "c\n4\n5\n")
    assert (
        assembled_df is None
        and report["records"] == {"bank": 1, "shop": 2}
        and not (tmp_path / "bank/share").exists()
    )
    with pytest.raises(ValueError, match="share"):
        assemble("a\n1\n", "a\n4\n")


def test_job_rejects_malformed_records_unless_quarantine_is_configured(
    spark, intersection, outputs, tmp_path
):
    (tmp_path / "bank.csv").write_text('id,t\n020,a\n021,b,surplus\n022,"open\n023,c\n')
    request = intersection | {
        "input_paths": intersection["input_paths"]
        | {"bank": str(tmp_path / "bank.csv")}
    }
    with pytest.raises(ValueError, match="2 records .*021,b,surplus"):
        run_job(spark, request)
    result = run_job(spark, request | {"quarantine": outputs("bad")})
    assert result["quarantined_records"] == {"bank": 2, "shop": 0}
    assert result["reports"][0] == {
        "party": "bank",
        "original_count": 1,
        "intersection_count": 1,
    }
    quarantined_df = spark.read.parquet(f"{outputs('bad')['bank']}/input_paths").select(
        "csv_text", "problem"
    )
    assert_rows(
        quarantined_df, [("021,b,surplus", "shape"), ('022,"open\n023,c', "shape")]
    )
