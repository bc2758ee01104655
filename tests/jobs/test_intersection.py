from pathlib import Path

import pytest

from partyframe.jobs.catalog import run_job
from tests.support import read_csv_folder, table, write_csv_file

COMMON_IDS = [f"{number:03}" for number in range(20, 80)]


def test_writes_sorted_unmodified_rows_to_receiver_only(
    spark, intersection, outputs, shuffles_only
):
    result = run_job(
        spark, intersection | {"receiver": "shop", "sort": True, "protocol": "any"}
    )
    rows = read_csv_folder(outputs("common")["shop"])
    assert [row["id"] for row in rows] == COMMON_IDS and rows[0][
        "note"
    ] == '1.50 "net",\nno. 20'
    assert list(rows[0]) == ["id", "visits", "note", "label"]
    assert not Path(outputs("common")["bank"]).parent.exists()
    assert result["intersection_count"] == 60 and result["psi_protocol"] == "PLAINTEXT"
    assert [tuple(report.values()) for report in result["reports"]] == [
        ("bank", 80, -1),
        ("shop", 80, 60),
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"receiver": ""}, {"receiver": "shop", "broadcast_result": True}],
    ids=str,
)
def test_writes_to_all_parties_when_receiver_is_unset_or_result_is_broadcast(
    spark, intersection, outputs, settings
):
    assert run_job(spark, intersection | settings | {"precheck_input": True})[
        "output_paths"
    ] == outputs("common")
    for path in outputs("common").values():
        assert sorted(row["id"] for row in read_csv_folder(path)) == COMMON_IDS


def test_rerun_with_parquet_input_overwrites_output(
    spark, intersection, outputs, tmp_path
):
    run_job(spark, intersection)
    table(spark, "id string", [("007",), ("7",)]).write.parquet(str(tmp_path / "few"))
    intersection["input_paths"]["shop"] = str(tmp_path / "few")
    run_job(spark, intersection)
    assert [row["id"] for row in read_csv_folder(outputs("common")["bank"])] == ["007"]


def test_failed_precheck_reports_party_and_writes_no_output(
    spark, intersection, tmp_path
):
    intersection["input_paths"]["shop"] = write_csv_file(
        tmp_path / "in" / "twice.csv", ["id"], [["021"], ["021"]]
    )
    with pytest.raises(ValueError, match="shop.*'repeated_keys': 1"):
        run_job(spark, intersection | {"precheck_input": True})
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"keys": ["id"]}, "keys must be an object"),
        ({"keys": {}}, "keys must be an object"),
        ({"keys": {"bank": ["id"], "Shop": ["id"]}}, "same parties"),
        ({"keys": {"bank": ["id"], "shop": []}}, "keys of shop"),
        (
            {"keys": {"bank": ["id"], "shop": ["id", "note"]}},
            "same number of key columns",
        ),
        ({"keys": {"bank": ["id"], "shop": ["uid"]}}, "unknown columns.*uid"),
        ({"input_paths": {"bank": "", "shop": "x"}}, "input_paths of bank"),
        (
            {"input_paths": {"bank": "absent.csv", "shop": "x"}},
            "does not exist: absent.csv",
        ),
        ({"receiver": "carrier"}, "receiver 'carrier'"),
        ({"row_order": {"carrier": "id"}}, "row_order names"),
        ({"sort": "yes"}, "sort must be true or false"),
        ({"output_format": "xml"}, "output_format"),
    ],
)
def test_rejects_invalid_request(spark, intersection, fault, message):
    with pytest.raises(ValueError, match=message):
        run_job(spark, intersection | fault)


@pytest.mark.parametrize("field", ["task_type", "keys", "input_paths", "output_paths"])
def test_reports_missing_required_field(spark, intersection, field):
    del intersection[field]
    with pytest.raises(ValueError, match=f"missing field: {field}"):
        run_job(spark, intersection)
