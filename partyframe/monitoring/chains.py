"""Analyze chains (groups of jobs with dependencies). `chains` has one row per chain, `tasks` one per job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    lit,
)

from partyframe.functions.json_text import with_json_object
from partyframe.monitoring.events import microseconds_between
from partyframe.plans.graphs import count_marked_ancestors, compute_node_levels
from partyframe.plans.joins import lookup_join


def summarize_chains(chains: DataFrame) -> DataFrame:
    """Return one row with the total and running chain counts, success rate and mean execution time."""
    return chains.agg(
        expr("count(*) as total_chains"),
        expr("count_if(status = 'RUNNING') as running_chains"),
        expr("try_divide(count_if(status = 'SUCCESS'), count(*)) as success_rate"),
        (avg(microseconds_between("started_at", "completed_at")) / 1e6).alias(
            "avg_execution_seconds"
        ),
    )


def with_task_counts(chains: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add each chain's `total_tasks`, `completed_tasks` and `failed_tasks`."""
    counts_df = tasks.groupBy("chain_id").agg(
        expr("count(*) as total_tasks"),
        expr("count_if(status = 'SUCCESS') as completed_tasks"),
        expr("count_if(status = 'FAILURE') as failed_tasks"),
    )
    return chains.join(counts_df, "chain_id", "left").fillna(0, counts_df.columns[1:])


def with_progress(
    counts_df: DataFrame, fallback_status_col: str = "status"
) -> DataFrame:
    """Derive `progress` (a percentage) and `status` from the task counts.

    A chain fails if any task failed, and succeeds if it is non-empty and all its tasks completed.
    Otherwise, its status is taken from `fallback_status_col`.
    """
    status_sql = f"""case when failed_tasks > 0 then 'FAILURE'
                      when total_tasks > 0 and completed_tasks = total_tasks then 'SUCCESS' else {fallback_status_col} end"""
    progress_sql = "coalesce(try_divide(100 * completed_tasks, total_tasks), 0D)"
    return counts_df.withColumns(
        {"status": expr(status_sql), "progress": expr(progress_sql)}
    )


def size_distribution(chains: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the number and fraction of chains for each task count."""
    sizes_df = (
        with_task_counts(chains, tasks)
        .groupBy("total_tasks")
        .agg(count("*").alias("chains"))
    )
    return sizes_df.withColumn(
        "chain_share", col("chains") / chains.select(count("*")).scalar()
    )


def failure_reasons(tasks: DataFrame) -> DataFrame:
    """Count failed tasks and distinct affected chains by error type and message."""
    error_fields = {"type": "string", "message": "string"}
    failed_df = with_json_object(
        tasks.filter("status = 'FAILURE'"), "error_json", "error", error_fields
    )
    group_cols = [
        coalesce(f"error.{name}", lit("unknown")).alias(f"error_{name}")
        for name in error_fields
    ]
    return failed_df.groupBy(*group_cols).agg(
        count("*").alias("failed_tasks"), count_distinct("chain_id").alias("chains")
    )


def dependency_edges(tasks: DataFrame) -> DataFrame:
    """Return one row per dependency edge, where `to_task_id` depends on `from_task_id`.

    `state` describes the upstream task: `unknown` (not in the chain), `failed`, `met` (succeeded) or `open`.
    """
    edges_df = _to_graph_rows(tasks).selectExpr(
        "chain_id", "explode(needs) as from_task_id", "subtask_id as to_task_id"
    )
    states_df = tasks.groupBy("chain_id", col("subtask_id").alias("from_task_id")).agg(
        expr(
            """case when bool_or(status = 'FAILURE') then 'failed'
                    when bool_and(status = 'SUCCESS') then 'met' else 'open' end as state"""
        )
    )
    return (
        lookup_join(edges_df, states_df, ["chain_id", "from_task_id"], "left")
        .fillna("unknown", ["state"])
        .distinct()
    )


def task_levels(tasks: DataFrame) -> DataFrame:
    """Return each task's topological level (null if it can never run) and the number of tasks at that level."""
    return compute_node_levels(_to_graph_rows(tasks)).toDF(
        "chain_id", "subtask_id", "task_level", "level_width"
    )


def validate_chains(chains: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each chain's `verdict` (`empty`, `unknown_dependency`, `cycle` or `ok`) and `chain_type`."""
    graph_df = _to_graph_rows(tasks)
    references_df = graph_df.selectExpr(
        "*", "posexplode(array_prepend(needs, node)) as (place, name)"
    )
    task_flags_df = references_df.groupBy("chain_id", "name").agg(
        expr("min(place) > 0 as is_unknown"),
        expr("bool_or(execution_mode = 'parallel') as parallel"),
        expr("bool_or(is_callback) as callback"),
    )
    chain_flags_df = task_flags_df.groupBy("chain_id").agg(
        *[bool_or(name).alias(name) for name in task_flags_df.columns[2:]]
    )
    unschedulable_df = (
        compute_node_levels(graph_df)
        .filter("level is null")
        .selectExpr("graph as chain_id", "true as is_stuck")
        .distinct()
    )
    return (
        chains.join(chain_flags_df, "chain_id", "left")
        .join(unschedulable_df, "chain_id", "left")
        .selectExpr(
            "chain_id",
            """case when is_unknown is null then 'empty' when is_unknown then 'unknown_dependency'
                when is_stuck then 'cycle' else 'ok' end as verdict""",
            """case when parallel and callback then 'complex' when callback then 'chord'
                when parallel then 'parallel' else 'sequential' end as chain_type""",
        )
    )


def pending_tasks(tasks: DataFrame) -> DataFrame:
    """Return each pending task's `readiness` (`blocked`, `ready` or `waiting`) and `failed_ancestors` count."""
    graph_df = _to_graph_rows(tasks).selectExpr(
        "*", "status = 'FAILURE' as marked", "status = 'PENDING' as asked"
    )
    failed_ancestors_df = count_marked_ancestors(graph_df).toDF(
        "execution_id", "failed_ancestors"
    )

    key_cols = ["execution_id", "chain_id", "subtask_id"]
    completion_df = tasks.groupBy("chain_id", col("subtask_id").alias("need")).agg(
        expr("bool_and(status = 'SUCCESS') done")
    )
    dependencies_df = graph_df.filter("asked").select(
        *key_cols, explode_outer("needs").alias("need")
    )
    dependency_status_df = lookup_join(
        dependencies_df, completion_df, ["chain_id", "need"], "left"
    )
    pending_df = dependency_status_df.groupBy(*key_cols).agg(
        expr("bool_and(need is null or done is true) as ready")
    )
    return pending_df.join(failed_ancestors_df, "execution_id", "left").selectExpr(
        *key_cols,
        "case when failed_ancestors > 0 then 'blocked' when ready then 'ready' else 'waiting' end as readiness",
        "coalesce(failed_ancestors, 0) as failed_ancestors",
    )


def _to_graph_rows(tasks: DataFrame) -> DataFrame:
    dependencies_sql = (
        "array_distinct(array_compact(coalesce(depends_on, array()))) as needs"
    )
    return tasks.selectExpr(
        "*",
        "execution_id as id",
        "chain_id as graph",
        "subtask_id as node",
        dependencies_sql,
    )
