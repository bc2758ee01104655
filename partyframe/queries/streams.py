"""Queries that run a streaming job over all available input and then read back its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partyframe.models.linear import LinearModel
from partyframe.models.registry import load_registered_model
from partyframe.monitoring.envelopes import DECODED_COLUMNS
from partyframe.monitoring.events import LOG_ENTRY_KEY, PARSED_COLUMNS
from partyframe.monitoring.executions import overdue_executions
from partyframe.operators.parties import Party
from partyframe.queries.dataset import KEYS, LABEL_PARTY, Dataset
from partyframe.streaming import listeners, status
from partyframe.streaming.parties import streaming_intersection, streaming_scorer
from partyframe.streaming.runtime import read_stream


def status_parse_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw status messages into typed columns, quarantining malformed ones without failing the stream."""
    data = Dataset(spark, data_dir)
    job = status.message_sorter(_read_message_stream(data), data.work_folder).catch_up()
    combined_df = job.read("events").unionByName(
        job.read("quarantine"), allowMissingColumns=True
    )
    return combined_df.select(
        "execution_id", "status", "channel", "received_at", *PARSED_COLUMNS, "problem"
    )


def status_envelope_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode status envelopes published by workers, quarantining malformed ones without failing the stream."""
    data = Dataset(spark, data_dir)
    envelopes_df = read_stream(
        spark, data.path("status_messages"), data.table("status_messages").schema
    )
    job = status.envelope_router(envelopes_df, data.work_folder).catch_up()
    combined_df = job.read("events").unionByName(
        job.read("quarantine"), allowMissingColumns=True
    )
    return combined_df.select("message_id", *DECODED_COLUMNS, "problem")


def status_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate status events, which arrive on two channels and have no event ID."""
    data = Dataset(spark, data_dir)
    return (
        status.event_deduplicator(_read_message_stream(data), data.work_folder)
        .catch_up()
        .read("events")
    )


def status_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest status of each execution. Late events never overwrite newer ones."""
    data = Dataset(spark, data_dir)
    return (
        status.status_tracker(_read_message_stream(data), data.work_folder)
        .catch_up()
        .read("latest")
    )


def status_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each status event to a log once, with a human-readable message."""
    data = Dataset(spark, data_dir)
    log_df = (
        status.status_logger(_read_message_stream(data), data.work_folder)
        .catch_up()
        .read("log")
    )
    return log_df.select(*LOG_ENTRY_KEY, "message")


def listener_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status stream's message count, valid message ratio and latency per hour and channel."""
    data = Dataset(spark, data_dir)
    return (
        status.delivery_monitor(_read_message_stream(data), data.work_folder)
        .catch_up()
        .read("hours")
    )


def execution_overdue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unfinished executions whose latest event is older than the hard time limit."""
    data = Dataset(spark, data_dir)
    last_seen_df = (
        status.silence_monitor(_read_message_stream(data), data.work_folder)
        .catch_up()
        .read("heard")
    )
    return overdue_executions(last_seen_df, data.table("job_runs"))


def status_listener_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the status stream and update the job table and the status log."""
    data = Dataset(spark, data_dir)
    job = listeners.job_listener(
        _read_message_stream(data), data.table("job_runs"), data.work_folder
    ).catch_up()
    return job.read("jobs").select(
        "execution_id", "status", "updated_at", "result_json"
    )


def chain_listener_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive task states from the status stream and aggregate them into each chain's progress and status."""
    data = Dataset(spark, data_dir)
    chains_df = data.table("task_chains")
    tasks_df = data.table("chain_tasks")
    job = listeners.chain_listener(
        _read_message_stream(data), chains_df, tasks_df, data.work_folder
    )
    count_columns = ["total_tasks", "completed_tasks", "failed_tasks"]
    return (
        job.catch_up()
        .read("chains")
        .select("chain_id", "status", *count_columns, "progress")
    )


def psi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the carrier's intersection with the lender as rows arrive on both streams."""
    data = Dataset(spark, data_dir)
    job = streaming_intersection(
        _read_party_stream(data, "party_c"),
        _read_party_stream(data, "party_a"),
        data.output("party_c"),
    )
    return job.catch_up().read("matched").select("c_row", "id", "c_month", "calls")


def lr_predict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the lender's streaming rows with the label owner's static features and score them."""
    data = Dataset(spark, data_dir)
    saved_model = load_registered_model(
        data.table("saved_models"), "lr_exact", LinearModel.model_type
    )
    static_party = data.party(LABEL_PARTY)
    output_dir = data.output(saved_model.label_party)
    job = streaming_scorer(
        _read_party_stream(data, "party_a"),
        static_party,
        saved_model.model,
        ["a_row", "uid"],
        output_dir,
    )
    return job.catch_up().read("predictions")


def _read_message_stream(data: Dataset) -> DataFrame:
    return status.read_messages(data.spark, data.path("status_events"))


def _read_party_stream(data: Dataset, party: str) -> Party:
    return Party(
        read_stream(data.spark, data.path(party), data.table(party).schema),
        [KEYS[party]],
    )
