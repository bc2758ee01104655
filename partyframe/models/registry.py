"""Validate, export and import a model registry, a table with one stored model per row.

Its columns are `model_id`, `model_type`, `objective`, `sig_type`, `features`, `label_column`,
`label_party`, `bias` (intercept or base score), `weights`, `num_trees`, `nodes` and `created_at`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, first, lit, struct, to_json, when

from partyframe.functions.sigmoids import SIGMOIDS
from partyframe.models.linear import DEFAULT_SIGMOID, LinearModel
from partyframe.models.store import CONTENT_PARTS, SavedModel, assemble_model
from partyframe.models.trees import TreeModel
from partyframe.plans.storage import checkpoint_frame

_NODE_FIELDS = "tree int, node int, feature string, threshold double, leaf_value double"
_METADATA_FIELDS = (
    "model_type string, objective string, sig_type string, features array<string>, label string,"
    " label_party string, bias double, base_score double, num_trees int, created_at string"
)
_RECORD_SCHEMA = (
    f"model_id string, position int, weight double, {_NODE_FIELDS}, {_METADATA_FIELDS}"
)

_IS_COMPLETE = {
    LinearModel.model_type: """
        size(features) > 0 and size(features) = size(weights)
        and forall(features, feature -> feature is not null) and forall(weights, weight -> weight is not null)
    """,
    TreeModel.model_type: """
        forall(nodes, n -> n.tree is not null and n.node is not null)
        and size(array_distinct(transform(nodes, n -> shiftleft(bigint(n.tree), 32) + n.node))) = size(nodes)
        and size(filter(nodes, n -> n.node = 1 and n.tree >= 0 and n.tree < num_trees)) >= num_trees
    """,
}


def load_registered_model(
    registry: DataFrame, model_id: str, model_type: str
) -> SavedModel:
    """Load a model from the registry. Raise ValueError if it is missing, incomplete or of the wrong type."""
    row = registry.filter(col("model_id") == model_id).first()
    if row is None:
        raise ValueError(f"there is no model {model_id!r}")
    metadata = row.asDict(recursive=True)
    metadata |= {
        "label": row.label_column,
        "base_score": row.bias,
        "created_at": row.created_at.isoformat(),
    }
    weights = [
        {"position": position, "weight": weight}
        for position, weight in enumerate(row.weights)
    ]
    nodes = [node or {} for node in metadata["nodes"]]
    return assemble_model(
        metadata, weights if model_type == LinearModel.model_type else nodes, model_type
    )


def with_verdict(registry: DataFrame, model_type: str) -> DataFrame:
    """Validate each model and add `verdict`: `wrong_type`, `incomplete` (missing weights or trees) or `ok`."""
    verdict = when(col("model_type") != model_type, "wrong_type").when(
        expr(_IS_COMPLETE[model_type]), "ok"
    )
    return registry.withColumn("verdict", verdict.otherwise("incomplete"))


def export_models(registry: DataFrame, model_type: str, path: str) -> DataFrame:
    """Write each valid model of the given type to `path/model=<model_id>`, readable by `load_model`.

    Returns every `model_id` with its `verdict`. Rejected models are also listed in `path/_refused`.
    """
    validated_df = with_verdict(registry, model_type)
    valid_df = validated_df.filter("verdict = 'ok'").withColumnsRenamed(
        {"label_column": "label"}
    )
    common_cols = [
        "model_id",
        "model_type",
        "objective",
        "features",
        "label",
        "label_party",
        "string(created_at)",
    ]
    if model_type == LinearModel.model_type:
        metadata_df = valid_df.selectExpr(*common_cols, "bias", "sig_type")
        content_df = valid_df.selectExpr(
            "model_id", "features", "posexplode(weights) as (position, weight)"
        )
        content_df = content_df.selectExpr(
            "model_id", "position", "features[position] as feature", "weight"
        )
    else:
        metadata_df = valid_df.selectExpr(
            *common_cols, "bias as base_score", "num_trees"
        )
        content_df = valid_df.selectExpr("model_id", "inline(nodes)")

    def to_json_lines(part: str, df: DataFrame) -> DataFrame:
        return df.select(
            col("model_id").alias("model"),
            lit(part).alias("part"),
            to_json(struct("*")),
        )

    output_df = to_json_lines("metadata", metadata_df).union(
        to_json_lines(CONTENT_PARTS[model_type], content_df)
    )
    output_df.write.partitionBy("model", "part").text(path)
    verdicts_df = validated_df.select("model_id", "verdict")
    verdicts_df.filter("verdict != 'ok'").write.json(f"{path}/_refused")
    return verdicts_df


def import_models(spark: SparkSession, path: str, model_type: str) -> DataFrame:
    """Read exported models into a registry. Raise ValueError if metadata, weights or trees are missing."""
    records_df = (
        spark.read.schema(_RECORD_SCHEMA)
        .options(mode="FAILFAST", recursiveFileLookup=True)
        .json(path)
    )
    weight_sql = "if(position is null, null, struct(position, weight))"
    node_sql = (
        "if(tree is null, null, struct(tree, node, feature, threshold, leaf_value))"
    )
    # Each group collects a single model, which must fit in one registry row anyway.
    models_df = records_df.groupBy("model_id").agg(
        first(when(col("model_type").isNotNull(), struct("*")), ignorenulls=True).alias(
            "metadata"
        ),
        expr(f"sort_array(collect_list({weight_sql})).weight as weights"),
        expr(f"sort_array(collect_list({node_sql})) as nodes"),
    )
    sig_type = col("metadata.sig_type")
    registry = checkpoint_frame(
        models_df.select(
            "model_id",
            "metadata.model_type",
            "metadata.objective",
            when(sig_type.isin(*SIGMOIDS), sig_type)
            .otherwise(DEFAULT_SIGMOID)
            .alias("sig_type"),
            "metadata.features",
            col("metadata.label").alias("label_column"),
            "metadata.label_party",
            coalesce("metadata.bias", "metadata.base_score").alias("bias"),
            "weights",
            coalesce("metadata.num_trees", lit(0)).alias("num_trees"),
            "nodes",
            col("metadata.created_at").cast("timestamp_ntz").alias("created_at"),
        )
    )
    invalid_row = (
        with_verdict(registry, model_type)
        .filter("model_type is null or verdict != 'ok'")
        .first()
    )
    if invalid_row:
        reason = (
            "its metadata is missing"
            if invalid_row.model_type is None
            else invalid_row.verdict
        )
        raise ValueError(f"model {invalid_row.model_id!r} cannot be loaded: {reason}")
    return registry
