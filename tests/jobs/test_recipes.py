import json

import pytest

from partyframe.jobs.recipes import load_recipe, save_recipe
from partyframe.operators.alignment import align_parties
from partyframe.operators.parties import Party
from tests.support import assert_rows, table

SCHEMA = "id int, x double, y double, kind string"
STEPS = [
    ("fill_mean", ["x"]),
    ("standard_scaler", ["x"]),
    ("minmax_scaler", ["y"]),
    ("label_encoder", ["kind"]),
]
UNSEEN_ROWS = [(1, None, 9.0, "b"), (2, 5.0, None, "unseen"), (3, 1.0, 4.0, None)]


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("recipes") / "recipe"
    save_recipe(
        table(spark, SCHEMA, [(1, 1.0, 5.0, "b"), (2, 3.0, 5.0, None)]),
        STEPS,
        str(path),
    )
    return path


def test_transforms_unseen_rows_using_only_saved_statistics(spark, saved):
    transformed_df = load_recipe(spark, str(saved)).steps.transform(
        table(spark, SCHEMA, UNSEEN_ROWS)
    )
    assert_rows(
        transformed_df, [(1, 0.0, 4.0, 0), (2, 3.0, None, None), (3, -1.0, -1.0, 1)]
    )


def test_columns_without_training_values_become_null(spark, tmp_path):
    save_recipe(table(spark, SCHEMA, []), STEPS, str(tmp_path / "recipe"))
    transformed_df = load_recipe(spark, str(tmp_path / "recipe")).steps.transform(
        table(spark, SCHEMA, UNSEEN_ROWS)
    )
    assert_rows(transformed_df, [(key, None, None, None) for key in (1, 2, 3)])


def test_rejects_input_missing_a_fitted_column(spark, saved, tmp_path):
    aligned = align_parties(
        {"bank": Party(table(spark, SCHEMA, UNSEEN_ROWS).drop("y"), ["id"])}
    )
    with pytest.raises(ValueError, match="unknown columns.*y"):
        load_recipe(spark, str(saved)).deliver(aligned, {"bank": str(tmp_path / "out")})


def test_rejects_missing_or_incomplete_recipe(spark, saved, tmp_path):
    def write_and_load_recipe(*steps):
        (tmp_path / "recipe.json").write_text(json.dumps({"steps": steps}))
        load_recipe(spark, str(tmp_path))

    *numeric_steps, encoder_step = json.loads((saved / "recipe.json").read_text())[
        "steps"
    ]
    with pytest.raises(ValueError, match="no saved recipe"):
        load_recipe(spark, str(tmp_path))
    with pytest.raises(ValueError, match="incomplete: 'x'"):
        write_and_load_recipe(numeric_steps[0] | {"figures": {}})
    with pytest.raises(ValueError, match="incomplete.*does not exist"):
        write_and_load_recipe(encoder_step)
    (tmp_path / "classes-0").symlink_to(saved / "classes-3")
    with pytest.raises(ValueError, match="2 of their 3 classes"):
        write_and_load_recipe(encoder_step | {"n_classes": 3})
