"""Save and load individual models.

A model is a directory of JSON Lines files: `part=metadata` holds one record, and `part=weights` or
`part=trees` holds one record per feature or node. Bulk export and import in Spark use the same layout.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from partyframe.functions.sigmoids import SIGMOIDS
from partyframe.models.linear import DEFAULT_SIGMOID, LinearModel
from partyframe.models.trees import Node, TreeModel
from partyframe.sources.files import FileSystemClient, json_round_trip

Model = LinearModel | TreeModel

CONTENT_PARTS = {LinearModel.model_type: "weights", TreeModel.model_type: "trees"}


@dataclass(frozen=True)
class SavedModel:
    """A model and its training metadata."""

    model: Model
    label: str
    label_party: str
    parties: Sequence[str] = field(default_factory=list)
    training_params: Mapping[str, Any] = field(default_factory=dict)
    training_metrics: Mapping[str, Any] = field(default_factory=dict)
    created_at: str = field(
        default_factory=lambda: datetime.now(timezone.utc).isoformat()
    )


_METADATA_FIELDS = (
    "label",
    "label_party",
    "parties",
    "training_params",
    "training_metrics",
    "created_at",
)


def save_model(spark: SparkSession, saved_model: SavedModel, path: str) -> None:
    """Write a model to a new directory. The metadata is written last and acts as a completion marker."""
    model = saved_model.model
    fs = FileSystemClient(spark)
    metadata = {
        "model_type": model.model_type,
        "objective": model.objective,
        "features": list(model.features),
    }
    if isinstance(model, LinearModel):
        metadata |= {"bias": model.bias, "sig_type": model.sig_type}
        records = [
            {"position": position, "feature": feature, "weight": weight}
            for position, (feature, weight) in enumerate(
                zip(model.features, model.weights)
            )
        ]
    else:
        metadata |= {"base_score": model.base_score, "num_trees": model.num_trees}
        records = [node._asdict() for node in model.nodes]
    metadata |= {name: getattr(saved_model, name) for name in _METADATA_FIELDS}
    _write_records(
        fs, f"{path}/part={CONTENT_PARTS[model.model_type]}/part-00000.json", records
    )
    _write_records(fs, f"{path}/part=metadata/part-00000.json", [metadata])


def load_model(spark: SparkSession, path: str, model_type: str) -> SavedModel:
    """Load a model from `path`. Raise ValueError if it is missing, incomplete or of the wrong type."""
    fs = FileSystemClient(spark)
    metadata = _read_records(fs, f"{path}/part=metadata")
    if len(metadata) != 1:
        raise ValueError(f"there is no model at {path}: its metadata is missing")
    return assemble_model(
        metadata[0],
        _read_records(fs, f"{path}/part={CONTENT_PARTS[model_type]}"),
        model_type,
    )


def assemble_model(
    metadata: Mapping[str, Any], records: Sequence[Mapping[str, Any]], model_type: str
) -> SavedModel:
    """Build a model from its metadata and its weight or node records."""
    if metadata.get("model_type") != model_type:
        raise ValueError(
            f"the model has type {metadata.get('model_type')!r}, not {model_type!r}"
        )
    features = metadata["features"]
    objective = metadata["objective"]
    if model_type == LinearModel.model_type:
        weights = [
            record.get("weight")
            for record in sorted(records, key=lambda record: record["position"])
        ]
        sig_type = (
            metadata["sig_type"]
            if metadata.get("sig_type") in SIGMOIDS
            else DEFAULT_SIGMOID
        )
        model = LinearModel(features, weights, metadata["bias"], objective, sig_type)
    else:
        model = TreeModel(
            features,
            _parse_nodes(records),
            metadata["num_trees"],
            metadata["base_score"],
            objective,
        )
    return SavedModel(
        model, **{name: metadata[name] for name in _METADATA_FIELDS if name in metadata}
    )


class TreeCheckpointStore:
    """A checkpoint directory that stores each completed tree so interrupted training can resume."""

    def __init__(self, spark: SparkSession, path: str, settings: Mapping[str, Any]):
        """Open or create a checkpoint. Raise ValueError if it was created with different training `settings`."""
        self._files = FileSystemClient(spark)
        self._path = path
        if not self._files.exists(f"{path}/settings.json"):
            self._files.write_json(f"{path}/settings.json", settings)
        elif self._files.read_json(f"{path}/settings.json") != json_round_trip(
            settings
        ):
            raise ValueError(
                f"{path} holds the trees of a training with other settings"
            )

    def record(self, nodes: Sequence[Node]) -> None:
        path = f"{self._path}/trees/tree-{nodes[0].tree:06d}.json"
        _write_records(self._files, path, [node._asdict() for node in nodes])

    def extend(self, model: TreeModel, num_trees: int) -> TreeModel:
        """Return the model with subsequent checkpointed trees appended, up to `num_trees` in total."""
        checkpointed_nodes = _parse_nodes(
            _read_records(self._files, f"{self._path}/trees")
        )
        new_nodes = [
            node
            for node in checkpointed_nodes
            if model.num_trees <= node.tree < num_trees
        ]
        num_new_trees = len({node.tree for node in new_nodes})
        return replace(
            model,
            nodes=[*model.nodes, *new_nodes],
            num_trees=model.num_trees + num_new_trees,
        )


def _parse_nodes(records: Iterable[Mapping[str, Any]]) -> list[Node]:
    return [Node(*map(record.get, Node._fields)) for record in records]


def _write_records(
    fs: FileSystemClient, path: str, records: Iterable[Mapping[str, Any]]
) -> None:
    fs.write_text(
        path,
        "".join(json.dumps(record, ensure_ascii=False) + "\n" for record in records),
    )


def _read_records(fs: FileSystemClient, directory: str) -> list[dict[str, Any]]:
    file_contents = [
        fs.read_bytes(f"{directory}/{name}") for name in fs.names(directory)
    ]
    return [
        json.loads(line) for content in file_contents for line in content.splitlines()
    ]
