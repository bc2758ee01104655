"""Test the output files that queries write in addition to returning a DataFrame."""

import json
from pathlib import Path

import pytest

from partyframe.models.registry import load_registered_model
from partyframe.models.store import load_model
from partyframe.queries import (
    intersection,
    modelling,
    party_files,
    preparation,
    workflows,
)
from tests.support import read_csv_folder, list_visible_and_staged_outputs


@pytest.fixture
def run(spark, data_root):
    """Provide a function that runs a query on the smallest dataset and returns its rows and working directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def run_query(query):
        existing_folders = set(checkpoint_dir.glob("query-*"))
        rows = query(spark, str(data_root / "sf0.001")).collect()
        (folder,) = set(checkpoint_dir.glob("query-*")) - existing_folders
        return rows, folder

    return run_query


def records_by_key(folder, step):
    """Merge both parties' CSV output for a step into one record per uid."""
    outputs = [
        read_csv_folder(folder / party / step) for party in ("party_a", "party_b")
    ]
    left, right = ({record["uid"]: record for record in records} for records in outputs)
    assert left.keys() == right.keys() and len(left) == len(outputs[0]) == len(
        outputs[1]
    )
    return {key: record | right[key] for key, record in left.items()}


def test_written_row_order_matches_sort_positions(run):
    rows, folder = run(intersection.psi_sorted_positions)
    for party, row_number_column in {"party_a": "a_row", "party_b": "b_row"}.items():
        written = [
            int(record[row_number_column])
            for record in read_csv_folder(folder / party / "common")
        ]
        assert dict(enumerate(written, 1)) == {
            row.sort_position: row.row_no for row in rows if row.party == party
        }
        assert len(list(folder.glob(f"{party}/common/*.csv"))) > 1


def test_party_split_writes_only_owned_columns_and_reports_record_counts(run):
    rows, folder = run(party_files.party_split_write)
    report = json.loads((folder / "report.json").read_text())
    for party in ("party_a", "party_b"):
        records = read_csv_folder(folder / party / "share")
        assert report["records"][party] == len(records) == len(rows)
        assert {report["owners"][name] for name in records[0] if name != "uid"} == {
            party
        }


@pytest.mark.parametrize(
    "task_type",
    [
        "standard_scaler",
        "minmax_scaler",
        "label_encoder",
        "equal_width_binning",
        "quantile_binning",
        "fillna",
    ],
)
def test_preparation_job_output_matches_returned_rows(run, task_type):
    rows, folder = run(getattr(preparation, f"{task_type}_job"))
    records = records_by_key(folder, task_type)
    assert len(records) == len(rows) > 0
    for row in rows:
        fields = [records[row.uid][name] for name in row.__fields__[1:]]
        assert tuple(float(field) if field else None for field in fields) == row[1:]


def test_one_hot_encoding_output_matches_returned_indicators(run):
    rows, folder = run(preparation.onehot_encoder_job)
    records = records_by_key(folder, "onehot_encoder")
    prefixes = ("gender_", "city_", "education_", "occupation_")
    names = [
        name
        for name in records[rows[0].uid]
        if name.startswith(prefixes) and name != "education_years"
    ]
    assert len(records) == len(rows)
    for row in rows:
        assert [float(records[row.uid][name]) for name in names] == row.indicators
        assert [
            name for name, value in zip(names, row.indicators) if value
        ] == row.hot_columns


def test_end_to_end_workflow_persists_each_step_and_writes_predictions_to_one_party(
    run,
):
    (summary,), folder = run(workflows.workflow_end_to_end)
    assert list_visible_and_staged_outputs(folder) == [
        "evaluation.json",
        "party_a",
        "party_b",
        "statistics.json",
    ]
    assert list_visible_and_staged_outputs(folder / "party_a") == [
        "common",
        "model",
        "scaled",
    ]
    assert list_visible_and_staged_outputs(folder / "party_b") == [
        "common",
        "model",
        "predictions",
        "scaled",
    ]
    assert (
        json.loads((folder / "evaluation.json").read_text())["metrics"]["auc"]
        == summary.auc
    )
    assert json.loads((folder / "statistics.json").read_text())["age"][
        "mean"
    ] == pytest.approx(0, abs=1e-9)


def test_resumed_training_saves_original_and_new_trees(spark, data_root, run):
    _, folder = run(modelling.gbt_train_resume)
    registry = spark.read.parquet(str(data_root / "sf0.001" / "saved_models.parquet"))
    base_model = load_registered_model(registry, "gbt_main", "boost").model
    saved_model = load_model(spark, f"{folder}/party_b/model", "boost").model
    assert (
        saved_model.num_trees == 15
        and saved_model.nodes[: len(base_model.nodes)] == base_model.nodes
    )
    assert len(list(folder.glob("progress/trees/*.json"))) == 5
