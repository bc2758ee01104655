"""Fit a sequence of preprocessing steps once, save it as a recipe, and apply it to new data.

A recipe is saved as a directory. `recipe.json` lists the steps and their fitted statistics. Each
encoding step stores its classes in a separate Parquet table, so there is no limit on cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from partyframe.functions.columns import require_columns, require_numeric
from partyframe.jobs.tables import deliver_tables, materialize_if_needed
from partyframe.operators.alignment import JointTable
from partyframe.operators.encoding import fit_label_encoder, build_label_encoder
from partyframe.operators.filling import mean_filler_of
from partyframe.operators.fitted import (
    ColumnStats,
    TransformerPipeline,
    Transformer,
    compute_column_stats,
)
from partyframe.operators.scaling import minmax_scaler_of, standard_scaler_of
from partyframe.sources.delivery import OutputCommitter
from partyframe.sources.files import FileSystemClient
from partyframe.sources.tables import read_table, write_table

_STEP_BUILDERS = {
    "fill_mean": mean_filler_of,
    "standard_scaler": standard_scaler_of,
    "minmax_scaler": minmax_scaler_of,
}
_ENCODER_STEP = "label_encoder"
STEP_KINDS = (*_STEP_BUILDERS, _ENCODER_STEP)

_RECIPE_FILE = "recipe.json"


@dataclass(frozen=True)
class Recipe:
    """A fitted pipeline, the columns it transforms, and the subset that must be numeric on input."""

    steps: TransformerPipeline
    columns: list[str]
    numeric_columns: list[str]

    def deliver(
        self, joint: JointTable, paths: Mapping[str, str], file_format: str = "csv"
    ) -> dict[str, int]:
        """Transform and write each party's table. Nothing is refitted, so rows are transformed independently."""
        require_columns(joint.frame, self.columns)
        require_numeric(joint.frame, self.numeric_columns)
        with materialize_if_needed(joint, joint.frame), OutputCommitter(
            joint.frame.sparkSession
        ) as committer:
            party_dfs = {
                party: joint.part(party, self.steps.transform) for party in paths
            }
            return deliver_tables(committer, party_dfs, paths, file_format)


def save_recipe(
    train_df: DataFrame, steps: Sequence[tuple[str, Sequence[str]]], path: str
) -> None:
    """Fit each step on the output of the previous one and save the recipe to `path`.

    Each step is a `(kind, columns)` pair, where `kind` is one of `STEP_KINDS`.
    """
    if unknown_kinds := [kind for kind, _ in steps if kind not in STEP_KINDS]:
        raise ValueError(f"steps must be among {STEP_KINDS}, not {unknown_kinds}")
    with OutputCommitter(train_df.sparkSession) as committer:
        staging_path = committer.draft(path)
        step_specs = []
        for index, (kind, columns) in enumerate(steps):
            if kind == _ENCODER_STEP:
                transformer = fit_label_encoder(train_df, columns)
                fit_metadata = {
                    "n_classes": write_table(
                        transformer.classes,
                        f"{staging_path}/classes-{index}",
                        "parquet",
                    )
                }
            else:
                column_stats = compute_column_stats(train_df, columns)
                transformer = _STEP_BUILDERS[kind](column_stats)
                fit_metadata = {
                    "figures": {
                        name: stats._asdict() for name, stats in column_stats.items()
                    }
                }
            step_specs.append({"kind": kind, "columns": list(columns), **fit_metadata})
            train_df = transformer.transform(train_df)
        committer.files.write_json(
            f"{staging_path}/{_RECIPE_FILE}", {"steps": step_specs}
        )


def load_recipe(spark: SparkSession, path: str) -> Recipe:
    """Load a saved recipe. Raise ValueError if it is missing or its statistics or classes are incomplete."""
    fs = FileSystemClient(spark)
    if not fs.exists(f"{path}/{_RECIPE_FILE}"):
        raise ValueError(f"there is no saved recipe at {path}")

    def load_step(index: int, step: Mapping) -> Transformer:
        if step["kind"] != _ENCODER_STEP:
            column_stats = {
                name: [step["figures"][name][field] for field in ColumnStats._fields]
                for name in step["columns"]
            }
            return _STEP_BUILDERS[step["kind"]](
                {name: ColumnStats(*stats) for name, stats in column_stats.items()}
            )
        encoder = build_label_encoder(
            read_table(spark, f"{path}/classes-{index}"), step["columns"]
        )
        if (
            class_count := sum(table.n_rows for table in encoder.tables.values())
        ) != step["n_classes"]:
            raise ValueError(
                f"{step['columns']} have {class_count} of their {step['n_classes']} classes"
            )
        return encoder

    try:
        steps = fs.read_json(f"{path}/{_RECIPE_FILE}")["steps"]
        transformers = [load_step(index, step) for index, step in enumerate(steps)]
    except (KeyError, ValueError) as error:
        raise ValueError(
            f"the saved recipe at {path} is incomplete: {error}"
        ) from error
    first_kind_by_column = {
        name: step["kind"] for step in reversed(steps) for name in step["columns"]
    }
    numeric_names = [
        name for name, kind in first_kind_by_column.items() if kind != _ENCODER_STEP
    ]
    return Recipe(
        TransformerPipeline(transformers), list(first_kind_by_column), numeric_names
    )
