from pathlib import Path

import pytest

from partyframe.jobs.catalog import run_job
from partyframe.models.store import TreeCheckpointStore, load_model
from tests.support import assert_rows, read_csv_folder, write_csv_file

PARAMS = {
    "ss_lr": {"epochs": 8, "batch_size": 16},
    "ss_xgb": {"num_boost_round": 3, "max_depth": 2},
}


@pytest.fixture
def training(party_files, outputs):
    columns = {"features": ["visits", "risk"], "label": "label", "label_party": "shop"}
    paths = {"train_data": party_files, "model_output": outputs("model")}
    return lambda task_type: {
        "task_type": task_type,
        **columns,
        **paths,
        "params": PARAMS[task_type],
    }


@pytest.fixture
def prediction(party_files, outputs):
    paths = {
        "model_path": outputs("model"),
        "predict_data": party_files,
        "output_path": outputs("scored"),
    }
    return lambda task_type: {"task_type": f"{task_type}_predict", **paths}


@pytest.mark.parametrize(
    ("task_type", "model_type"), [("ss_lr", "sgd"), ("ss_xgb", "boost")]
)
def test_writes_predictions_to_label_party_only(
    spark, training, prediction, outputs, task_type, model_type
):
    run_job(spark, training(task_type))
    saved = load_model(spark, outputs("model")["bank"], model_type)
    assert (saved.model.features, saved.label_party, saved.parties) == (
        ["visits", "risk"],
        "shop",
        ["bank", "shop"],
    )
    assert saved.training_params.items() >= PARAMS[task_type].items()

    result = run_job(spark, prediction(task_type) | {"keep_columns": ["label"]})
    path = outputs("scored")["shop"]
    assert not result.pop("secure_mode") and not result.pop("weights_encrypted")
    assert result == {
        "output_path": {"shop": path},
        "receiver_party": "shop",
        "num_predictions": 60,
    }
    assert list(read_csv_folder(path)[0]) == [
        "id",
        "label",
        "probability",
        "prediction",
    ]
    assert sum(row["label"] == row["prediction"] for row in read_csv_folder(path)) >= 54
    assert not Path(outputs("scored")["bank"]).exists()


def test_training_job_scores_keyless_test_data_by_row_position(
    spark, training, outputs, tmp_path
):
    risks = [-2, 2, 2, -2, -2, -2, 2]
    test_paths = {
        "bank": write_csv_file(tmp_path / "bank.csv", ["risk"], zip(risks)),
        "shop": write_csv_file(tmp_path / "shop.csv", ["visits"], [[0.5]] * 7),
    }
    overrides = {
        "test_data": test_paths,
        "prediction_output": outputs("scored"),
        "prediction_receiver": "bank",
    }
    assert run_job(spark, training("ss_lr") | overrides)["num_predictions"] == 7
    rows = read_csv_folder(outputs("scored")["bank"])
    assert list(rows[0]) == ["probability", "prediction"]
    assert [int(row["prediction"]) for row in rows] == [risk > 0 for risk in risks]


def test_interrupted_boosting_resumes_from_last_checkpoint(
    spark, training, outputs, tmp_path, monkeypatch
):
    request = training("ss_xgb") | {"progress_path": f"{tmp_path}/progress"}
    original_record = TreeCheckpointStore.record
    checkpointed_trees = []

    def record_and_interrupt_once(store, nodes):
        original_record(store, nodes)
        checkpointed_trees.append(nodes[0].tree)
        if checkpointed_trees == [0, 1]:
            raise InterruptedError

    monkeypatch.setattr(TreeCheckpointStore, "record", record_and_interrupt_once)
    with pytest.raises(InterruptedError):
        run_job(spark, request)
    assert not Path(outputs("model")["shop"]).exists()
    assert run_job(spark, request)["num_trees"] == 3 and checkpointed_trees == [0, 1, 2]

    run_job(spark, training("ss_xgb") | {"model_output": outputs("unbroken")})
    assert_rows(
        *(
            load_model(spark, outputs(step)["shop"], "boost").model.nodes
            for step in ("model", "unbroken")
        )
    )


def test_warm_start_preserves_existing_trees(spark, training, outputs):
    run_job(spark, training("ss_xgb"))
    overrides = {
        "model_path": outputs("model"),
        "model_output": outputs("longer"),
        "params": {"num_boost_round": 4},
    }
    run_job(spark, training("ss_xgb") | overrides)
    base_model, extended_model = (
        load_model(spark, outputs(step)["shop"], "boost").model
        for step in ("model", "longer")
    )
    assert (
        extended_model.num_trees == 4
        and [node for node in extended_model.nodes if node.tree < 3] == base_model.nodes
    )


@pytest.mark.parametrize("task_type", PARAMS)
def test_rejects_invalid_training_request(spark, training, task_type):
    invalid_cases = {
        "label_party 'carrier'": {"label_party": "carrier"},
        "unknown parameters.*speed": {"params": {"speed": 1}},
        "unknown columns.*height": {"features": ["risk", "height"]},
        "unknown columns.*churn": {"label": "churn"},
        "not numeric.*city": {"features": ["city"]},
        "model_output": {"model_output": None},
    }
    for message, overrides in invalid_cases.items():
        with pytest.raises(ValueError, match=message):
            run_job(spark, training(task_type) | overrides)


def test_rejects_invalid_prediction_request(spark, training, prediction, outputs):
    run_job(spark, training("ss_lr"))
    run_job(
        spark,
        training("ss_lr") | {"model_output": outputs("other"), "params": {"epochs": 1}},
    )
    invalid_cases = {
        "there is no model": {"model_path": outputs("absent")},
        "not the same model": {
            "model_path": outputs("model") | {"bank": outputs("other")["bank"]}
        },
        "type 'sgd'": {"task_type": "ss_xgb_predict"},
        "no path for the receiver 'shop'": {
            "output_path": {"bank": outputs("scored")["bank"]}
        },
        "receiver's own columns": {"receiver_party": "bank", "keep_columns": ["label"]},
    }
    for message, overrides in invalid_cases.items():
        with pytest.raises(ValueError, match=message):
            run_job(spark, prediction("ss_lr") | overrides)


def test_applies_top_level_hyperparameters_and_rejects_conflicts(spark, training):
    result = run_job(spark, training("ss_lr") | {"learning_rate": 0.1, "epochs": 8})
    assert result["params"].items() >= {"learning_rate": 0.1, "epochs": 8}.items()
    assert result["model_saved"] is True and result["prediction_output"] is None
    with pytest.raises(ValueError, match="max_depth"):
        run_job(spark, training("ss_xgb") | {"max_depth": 4})
