import json

import pytest

from partyframe.jobs.catalog import run_job

EVALUATION_COLUMNS = {"label_column": "label", "prediction_column": "risk"}


@pytest.fixture
def run(spark, party_files, tmp_path):
    def run_and_read_report(task_type, **settings):
        report = tmp_path / "reports" / "report.json"
        paths = {
            "input_data": party_files,
            "prediction_data": party_files,
            "output_report": str(report),
        }
        result = run_job(spark, {"task_type": task_type, **paths, **settings})
        if report.is_dir():
            return result, [
                json.loads(line)
                for part in report.glob("part*")
                for line in part.read_text().splitlines()
            ]
        return result, json.loads(
            report.read_text(encoding="utf-8"), parse_constant=pytest.fail
        )

    return run_and_read_report


def test_table_statistics_cover_numeric_and_string_columns(run):
    result, report = run("table_statistics")
    assert (
        result["columns"]
        == list(report)
        == ["risk", "age", "city", "visits", "note", "label"]
    )
    assert (
        report["age"].items()
        >= {"data_type": "bigint", "missing_count": 6, "mean": 70, "median": 70}.items()
    )
    assert (
        report["city"].items()
        >= {"data_type": "string", "value_count": 40, "max_value": "rome"}.items()
    )


def test_correlation_matrix_is_symmetric(run):
    result, report = run("pearson_correlation", columns=["risk", "label", "age"])
    assert result["n_rows"] == 54 and report["age"]["age"] == 1
    assert report["risk"]["label"] == report["label"]["risk"] > 0.7


def test_vif_report_includes_values_and_diagnosis(run):
    _, report = run("vif", columns=["risk", "visits"])
    assert report["diagnosis"] == {"risk": "none", "visits": "none"} and report[
        "parties"
    ] == ["bank", "shop"]
    assert report["vif_values"]["risk"] == pytest.approx(report["vif_values"]["visits"])


def test_evaluates_scores_and_labels_from_different_parties(run):
    result, report = run("biclassification_eval", **EVALUATION_COLUMNS, bucket_size=4)
    assert result["metrics"] == report["metrics"] and report["metrics"]["auc"] == 1
    assert sum(report["metrics"]["confusion_matrix"].values()) == 60
    assert [bucket["n_rows"] for bucket in report["buckets"]] == [15] * 4
    assert report["config"] == EVALUATION_COLUMNS | {"bucket_size": 4, "threshold": 0.5}


def test_grouped_evaluation_writes_one_json_line_per_group(run):
    _, lines = run("regression_eval", **EVALUATION_COLUMNS, group_column="city")
    assert {line["group"]: line["metrics"]["n_rows"] for line in lines} == {
        "Rome": 20,
        "rome": 20,
        None: 20,
    }
    assert lines[0]["config"] == EVALUATION_COLUMNS | {
        "group_column": "city"
    } and lines[0]["parties"] == ["bank", "shop"]


def test_grouped_evaluation_supports_one_group_per_row(run):
    _, lines = run("biclassification_eval", **EVALUATION_COLUMNS, group_column="note")
    assert [(line["metrics"]["auc"], len(line["buckets"])) for line in lines] == [
        (None, 1)
    ] * 60


@pytest.mark.parametrize(
    "task_type",
    [
        "table_statistics",
        "pearson_correlation",
        "vif",
        "biclassification_eval",
        "regression_eval",
    ],
)
def test_rejects_unknown_column_without_writing_report(run, tmp_path, task_type):
    with pytest.raises(ValueError, match="height"):
        run(
            task_type,
            columns=["age", "height"],
            label_column="label",
            prediction_column="height",
        )
    assert not (tmp_path / "reports").exists()
