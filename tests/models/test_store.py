from datetime import datetime

import pytest

from partyframe.models.linear import LinearModel
from partyframe.models.registry import (
    export_models,
    import_models,
    load_registered_model,
)
from partyframe.models.store import (
    SavedModel,
    TreeCheckpointStore,
    load_model,
    save_model,
)
from partyframe.models.trees import Node, TreeModel
from tests.support import assert_rows, table

WEIGHTS = LinearModel(["b", "größe"], [0.1 + 0.2, -5e-324], 1 / 3, sig_type="t3")
NODES = [
    Node(0, 1, "b", 0.1),
    Node(0, 2, leaf_value=1 / 3),
    Node(0, 3, leaf_value=-1.0),
    Node(1, 1, leaf_value=0.5),
]
TREES = TreeModel(["b"], NODES, 2, base_score=-0.25)


@pytest.fixture
def registry(spark):
    nodes = [node[:5] for node in NODES]
    models = [
        (
            "weights",
            "sgd",
            "t3",
            WEIGHTS.features,
            WEIGHTS.bias,
            WEIGHTS.weights,
            0,
            [],
        ),
        ("odd/name=1", "sgd", "T3", ["b"], 0.0, [1.0], 0, []),
        ("short", "sgd", None, ["a", "b"], 0.0, [1.0], 0, []),
        ("null weight", "sgd", None, ["a"], 0.0, [None], 0, []),
        ("trees", "boost", None, ["b"], -0.25, [], 2, nodes),
        ("lost tree", "boost", None, ["b"], 0.0, [], 2, nodes[:3]),
        ("twice", "boost", None, ["b"], 0.0, [], 2, nodes + nodes[:1]),
    ]
    schema = (
        "model_id string, model_type string, sig_type string, features array<string>, bias double,"
        " weights array<double>, num_trees int,"
        " nodes array<struct<tree int, node int, feature string, threshold double, leaf_value double>>,"
        " objective string, label_column string, label_party string, created_at timestamp_ntz"
    )
    return table(
        spark,
        schema,
        [
            (*model, "logistic", "label", "shop", datetime(2025, 1, 2))
            for model in models
        ],
    )


@pytest.mark.parametrize("model", [WEIGHTS, TREES], ids=["weights", "trees"])
def test_saved_model_round_trips_exactly(spark, tmp_path, model):
    saved = SavedModel(
        model, "label", "shop", ["bank", "shop"], {"seed": 42}, {"n_rows": 7}
    )
    save_model(spark, saved, str(tmp_path))
    assert load_model(spark, str(tmp_path), model.model_type) == saved


@pytest.mark.parametrize(
    ("model", "part"), [(WEIGHTS, "metadata"), (WEIGHTS, "weights"), (TREES, "trees")]
)
def test_load_rejects_model_with_missing_part_file(spark, tmp_path, model, part):
    save_model(spark, SavedModel(model, "label", "shop"), str(tmp_path))
    next(tmp_path.glob(f"part={part}/*.json")).unlink()
    with pytest.raises(ValueError, match="metadata is missing|incomplete"):
        load_model(spark, str(tmp_path), model.model_type)


def test_load_rejects_wrong_model_type(spark, tmp_path):
    save_model(spark, SavedModel(TREES, "label", "shop"), str(tmp_path))
    with pytest.raises(ValueError, match="type 'boost'"):
        load_model(spark, str(tmp_path), "sgd")


def test_checkpoint_store_restores_trees_only_with_matching_settings(spark, tmp_path):
    checkpoint_store = TreeCheckpointStore(spark, str(tmp_path), {"features": ("b",)})
    empty_model = TreeModel(["b"], [], 0, -0.25)
    checkpoint_store.record(NODES[:3])
    checkpoint_store.record(NODES[3:])
    reopened_store = TreeCheckpointStore(spark, str(tmp_path), {"features": ("b",)})
    assert (
        reopened_store.extend(empty_model, 5) == TREES
        and reopened_store.extend(empty_model, 1).nodes == NODES[:3]
    )
    with pytest.raises(ValueError, match="other settings"):
        TreeCheckpointStore(spark, str(tmp_path), {"features": ["a"]})


def test_registry_loads_only_valid_models(registry):
    assert load_registered_model(registry, "weights", "sgd").model == WEIGHTS
    for model_id, model_type in [
        ("absent", "sgd"),
        ("short", "sgd"),
        ("trees", "sgd"),
        ("lost tree", "boost"),
    ]:
        with pytest.raises(ValueError):
            load_registered_model(registry, model_id, model_type)


def test_exported_weights_can_be_imported_and_loaded(spark, registry, tmp_path):
    export_statuses = dict(export_models(registry, "sgd", f"{tmp_path}/out").collect())
    assert [
        export_statuses[model_id] for model_id in ("short", "null weight", "trees")
    ] == ["incomplete", "incomplete", "wrong_type"]
    imported_df = import_models(spark, f"{tmp_path}/out", "sgd").select(
        "model_id", "sig_type", "weights"
    )
    assert_rows(
        imported_df,
        [("weights", "t3", WEIGHTS.weights), ("odd/name=1", "t1", [1.0])],
        tolerance=0,
    )
    assert load_model(spark, f"{tmp_path}/out/model=weights", "sgd").model == WEIGHTS


@pytest.mark.parametrize("part", ["metadata", "trees"])
def test_import_rejects_export_with_missing_part_file(spark, registry, tmp_path, part):
    export_models(registry, "boost", f"{tmp_path}/out")
    assert_rows(
        import_models(spark, f"{tmp_path}/out", "boost").select("model_id"),
        [("trees",)],
    )
    next(tmp_path.glob(f"out/model=trees/part={part}/part-*")).unlink()
    with pytest.raises(ValueError, match="'trees' cannot be loaded"):
        import_models(spark, f"{tmp_path}/out", "boost")
