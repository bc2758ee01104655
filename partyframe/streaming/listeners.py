"""Listeners that keep stored copies of the job and chain tables in sync with the status stream.

The input tables are copied into `folder` on the first run and are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from partyframe.monitoring import chains as chain_tables
from partyframe.monitoring import events
from partyframe.monitoring.executions import (
    status_changes,
    latest_status_updates,
    with_tracking_columns,
)
from partyframe.plans.storage import cached
from partyframe.session import run_concurrently
from partyframe.streaming.copies import deduplicate_stream, deduplicate_locally
from partyframe.streaming.runtime import StreamJob
from partyframe.streaming.tables import AppendTable, KeyedTable

_STATUS_BY_COUNT_COLUMN = {"completed_tasks": "SUCCESS", "failed_tasks": "FAILURE"}


def job_listener(
    messages: DataFrame, jobs: DataFrame, folder: str, horizon: str | None = None
) -> StreamJob:
    """Upsert events into `jobs`, append each once to `log`, and route invalid messages to `quarantine`."""
    parsed_df = events.parse_messages(messages)
    locally_deduped_df = deduplicate_locally(
        messages, ["execution_id", "status", "sent_at", "payload"]
    )
    keyed_df = events.valid_events(locally_deduped_df).withColumn(
        "entry", events.log_entry_id()
    )
    deduped_df = deduplicate_stream(keyed_df, ["entry"], "received_at", horizon).drop(
        "entry"
    )
    # Invalid messages bypass deduplication, so they add nothing to the state store.
    stream = parsed_df.filter("problem is not null").unionByName(
        deduped_df, allowMissingColumns=True
    )

    initial_jobs = with_tracking_columns(jobs).withColumn(
        "result_at", lit(None).cast("timestamp_ntz")
    )
    job_table = KeyedTable(f"{folder}/jobs", initial_jobs, ["execution_id"])
    log_table = AppendTable(f"{folder}/log", events.log_entries(parsed_df))
    quarantine_table = AppendTable(
        f"{folder}/quarantine", parsed_df.drop(*events.PARSED_COLUMNS)
    )
    job_table.start_from(initial_jobs)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid_df = batch.filter("problem is null")
            updates_df = latest_status_updates(valid_df, with_results=True)
            writes = [
                lambda: job_table.upsert(
                    status_changes(job_table.joined_with(updates_df, before=batch_id)),
                    batch_id,
                ),
                lambda: log_table.append(events.log_entries(valid_df), batch_id),
                lambda: quarantine_table.append(
                    batch.filter("problem is not null"), batch_id
                ),
            ]
            run_concurrently(batch.sparkSession, writes)

    return StreamJob(
        stream,
        folder,
        on_batch,
        {"jobs": job_table, "log": log_table, "quarantine": quarantine_table},
    )


def chain_listener(
    messages: DataFrame, chains: DataFrame, tasks: DataFrame, folder: str
) -> StreamJob:
    """Upsert events into `tasks` and roll them up into the counts, progress and status in `chains`.

    Counts are updated incrementally from each batch's deltas, so a large chain is not recounted
    every time one of its tasks changes status.
    """
    chains_with_counts = chain_tables.with_task_counts(
        chains.withColumn("given_status", col("status")), tasks
    )
    initial_chains = chain_tables.with_progress(chains_with_counts)
    initial_tasks = with_tracking_columns(tasks)
    chain_table = KeyedTable(f"{folder}/chains", initial_chains, ["chain_id"])
    task_table = KeyedTable(f"{folder}/tasks", initial_tasks, ["execution_id"])
    initial_loads = [
        lambda: chain_table.start_from(initial_chains),
        lambda: task_table.start_from(initial_tasks),
    ]
    run_concurrently(messages.sparkSession, initial_loads)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            status_changes(
                task_table.joined_with(latest_status_updates(batch), before=batch_id)
            )
        ) as updated_tasks:
            deltas = _compute_count_deltas(updated_tasks)
            writes = [
                lambda: task_table.upsert(updated_tasks, batch_id),
                lambda: chain_table.upsert(
                    _apply_count_deltas(chain_table.joined_with(deltas, batch_id)),
                    batch_id,
                ),
            ]
            run_concurrently(batch.sparkSession, writes)

    stream = events.valid_events(messages).select(
        "execution_id", "status", "event_time"
    )
    return StreamJob(
        stream, folder, on_batch, {"chains": chain_table, "tasks": task_table}
    )


def _compute_count_deltas(updated_tasks: DataFrame) -> DataFrame:
    delta_exprs = [
        expr(
            f"count_if(status = '{status}') - count_if(previous_status = '{status}') as more_{name}"
        )
        for name, status in _STATUS_BY_COUNT_COLUMN.items()
    ]
    return updated_tasks.groupBy("chain_id").agg(*delta_exprs)


def _apply_count_deltas(chains_with_deltas: DataFrame) -> DataFrame:
    updated_counts = {
        name: col(name) + col(f"more_{name}") for name in _STATUS_BY_COUNT_COLUMN
    }
    return chain_tables.with_progress(
        chains_with_deltas.withColumns(updated_counts), "given_status"
    )
