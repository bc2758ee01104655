"""Streaming jobs over raw status messages. Each stores its tables and checkpoint in `folder`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from partyframe.monitoring import envelopes, events, executions
from partyframe.plans.storage import cached
from partyframe.session import run_concurrently
from partyframe.streaming.copies import deduplicate_stream, deduplicate_locally
from partyframe.streaming.runtime import StreamJob, read_stream
from partyframe.streaming.tables import AppendTable, KeyedTable

MESSAGE_FORMATS = ("parquet", "json", "envelope")


def read_messages(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read status messages from `path` as a stream with their declared schema.

    `envelope` files contain one published message per line. The file modification time is used as the arrival time.
    """
    if file_format != "envelope":
        return read_stream(
            spark, path, events.MESSAGE_SCHEMA, file_format, files_per_batch
        )
    lines = read_stream(spark, path, "value string", "text", files_per_batch)
    return envelopes.envelopes_to_messages(
        lines, "value", lit("file"), col("_metadata.file_modification_time")
    )


def message_sorter(messages: DataFrame, folder: str) -> StreamJob:
    """Append valid messages to the typed `events` table, and invalid ones unchanged to `quarantine`."""
    return _build_routing_job(
        events.parse_messages(messages), events.PARSED_COLUMNS, [], folder
    )


def envelope_router(envelopes_df: DataFrame, folder: str) -> StreamJob:
    """Decode the envelopes in `message` into `events`, and append malformed ones unchanged to `quarantine`.

    All other columns, such as the channel and arrival time, are passed through to both tables.
    """
    return _build_routing_job(
        envelopes.decode_envelopes(envelopes_df),
        envelopes.DECODED_COLUMNS,
        ["message"],
        folder,
    )


def event_deduplicator(
    messages: DataFrame, folder: str, horizon: str | None = None
) -> StreamJob:
    """Append each event once to `events`, regardless of how many duplicates arrive or how late.

    Event keys stay in state indefinitely unless `horizon` bounds the time between duplicates.
    """
    deduped_df = deduplicate_stream(
        events.with_event_key(_prededuplicate_and_parse_events(messages)),
        events.EVENT_KEY,
        "received_at",
        horizon,
    )
    return _build_append_job(
        deduped_df.select(*events.EVENT_KEY, "payload"), folder, "events"
    )


def status_logger(
    messages: DataFrame, folder: str, horizon: str | None = None
) -> StreamJob:
    """Append each distinct event once to `log`, with a human-readable message."""
    keyed_df = _prededuplicate_and_parse_events(
        messages, *events.LOG_CONTEXT
    ).withColumn("entry", events.log_entry_id())
    return _build_append_job(
        events.log_entries(
            deduplicate_stream(keyed_df, ["entry"], "received_at", horizon)
        ),
        folder,
        "log",
    )


def status_tracker(messages: DataFrame, folder: str) -> StreamJob:
    """Upsert each execution's current status into `latest`. Late events never overwrite newer ones."""
    return _build_upsert_job(
        events.latest_events(events.valid_events(messages)),
        folder,
        "latest",
        ["execution_id"],
    )


def delivery_monitor(messages: DataFrame, folder: str) -> StreamJob:
    """Upsert volume, validity and latency metrics per hour and channel into `hours`, including the current hour."""
    return _build_upsert_job(
        events.hourly_delivery_metrics(messages),
        folder,
        "hours",
        ["hour_start", "channel"],
    )


def silence_monitor(messages: DataFrame, folder: str) -> StreamJob:
    """Upsert each execution's latest activity into `heard`, so `overdue_executions` can detect inactive ones."""
    return _build_upsert_job(
        executions.latest_activity(events.parse_messages(messages)),
        folder,
        "heard",
        ["execution_id"],
    )


def _build_routing_job(
    parsed_df: DataFrame, parsed_columns: list[str], raw_columns: list[str], folder: str
) -> StreamJob:
    event_table = AppendTable(
        f"{folder}/events", parsed_df.drop("problem", *raw_columns)
    )
    quarantine_table = AppendTable(
        f"{folder}/quarantine", parsed_df.drop(*parsed_columns)
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            writes = [
                lambda: event_table.append(batch.filter("problem is null"), batch_id),
                lambda: quarantine_table.append(
                    batch.filter("problem is not null"), batch_id
                ),
            ]
            run_concurrently(batch.sparkSession, writes)

    return StreamJob(
        parsed_df,
        folder,
        on_batch,
        {"events": event_table, "quarantine": quarantine_table},
    )


def _prededuplicate_and_parse_events(
    messages: DataFrame, *keep_columns: str
) -> DataFrame:
    """Return valid events. Most duplicates arrive close together and are dropped before JSON parsing."""
    dedup_keys = ["execution_id", "status", "sent_at", "payload"]
    locally_deduped_df = deduplicate_locally(
        messages.select(*dedup_keys, "received_at", *keep_columns), dedup_keys
    )
    return events.valid_events(locally_deduped_df).select(
        *events.EVENT_KEY, "payload", "received_at", *keep_columns
    )


def _build_append_job(stream: DataFrame, folder: str, table_name: str) -> StreamJob:
    table = AppendTable(f"{folder}/{table_name}", stream)
    return StreamJob(stream, folder, table.append, {table_name: table})


def _build_upsert_job(
    aggregated_df: DataFrame, folder: str, table_name: str, keys: list[str]
) -> StreamJob:
    table = KeyedTable(f"{folder}/{table_name}", aggregated_df, keys)
    return StreamJob(
        aggregated_df, folder, table.upsert, {table_name: table}, output_mode="update"
    )
