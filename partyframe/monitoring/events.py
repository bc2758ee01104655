"""Validation of raw status messages, and metrics derived from the messages alone.

Messages have no unique ID, are delivered once per channel, and may be lost, duplicated, late or
malformed. Results do not depend on arrival order. All timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    posexplode,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from partyframe.functions.json_text import get_raw_field, with_json_object

MESSAGE_SCHEMA = (
    "execution_id string, task_id string, subtask_id string, status string, sent_at string, payload string,"
    " worker_container string, task_name string, channel string, received_at timestamp_ntz"
)

# The stages that every successful execution reports before it completes, in order.
EXPECTED_STAGES = (
    "queue_task_started",
    "task_started",
    "cluster_init",
    "cluster_initialized",
    "device_creation",
    "devices_initialized",
    "task_execution",
)

# Deduplication keys for events and status log entries.
EVENT_KEY = ["execution_id", "status", "stage", "event_time"]
LOG_ENTRY_KEY = ["execution_id", "status", "event_time", "payload"]

LOG_CONTEXT = ["task_id", "subtask_id", "worker_container", "task_name"]
PARSED_COLUMNS = ["event_time", "stage", "progress", "error_type"]
SLOW_DELIVERY_SECONDS = 1

_SENT_AT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{6})?Z?\z"


def microseconds_between(start: str | Column, end: str | Column) -> Column:
    """Return the exact microseconds from `start` to `end`, independent of the session time zone."""
    start, end = (col(ts) if isinstance(ts, str) else ts for ts in (start, end))
    return (
        (end - start).cast("interval second").cast("decimal(18, 6)") * 1_000_000
    ).cast("long")


def parse_sent_at(text: Column) -> Column:
    """Parse a timestamp like `2025-03-09T02:30:00`, with an optional six-digit fraction and `Z`; null if invalid."""
    return when(text.rlike(_SENT_AT_PATTERN), substring_index(text, "Z", 1)).try_cast(
        "timestamp_ntz"
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the validation error as `problem` and populate `PARSED_COLUMNS` for valid rows. Supports streaming."""
    timestamped = messages.withColumn("_time", parse_sent_at(col("sent_at")))
    fields = {"stage": "string", "progress": "double", "error_type": "string"}
    return with_json_object(timestamped, "payload", "_body", fields).selectExpr(
        "* except (_body, _time)",
        """case when execution_id is null then 'no_execution_id' when status is null then 'no_status'
                when _time is null then 'bad_time' when _body is null then 'bad_payload' end as problem""",
        "if(problem is null, _time, null) as event_time",
        "if(problem is null, _body.stage, null) as stage",
        "if(problem is null, _body.progress, null) as progress",
        "if(problem is null, _body.error_type, null) as error_type",
    )


def valid_events(messages: DataFrame) -> DataFrame:
    """Return the parsed messages that pass validation, including duplicates."""
    return parse_messages(messages).filter("problem is null").drop("problem")


def with_event_key(events: DataFrame) -> DataFrame:
    """Replace a null `stage` with an empty string so the `EVENT_KEY` columns contain no nulls."""
    return events.withColumn("stage", coalesce("stage", lit("")))


def event_ordering_key(time_column: str = "event_time", *tie_breakers: str) -> Column:
    """Build a sort key whose maximum is the current state: latest event time, with ties to SUCCESS, then FAILURE."""
    status_priority = expr(
        "case status when 'SUCCESS' then 2 when 'FAILURE' then 1 else 0 end"
    )
    return struct(
        col(time_column).alias("event_time"),
        status_priority.alias("finality"),
        "status",
        *tie_breakers,
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Return the `status`, `event_time`, `stage` and `progress` of each execution's latest event."""
    latest = F.max(
        event_ordering_key("event_time", "payload", "stage", "progress")
    ).alias("latest")
    columns = [
        f"latest.{name}" for name in ("status", "event_time", "stage", "progress")
    ]
    return events.groupBy("execution_id").agg(latest).select("execution_id", *columns)


def log_entry_id() -> Column:
    """Hash the log entry key for deduplication, keeping large payloads out of streaming state."""
    # Length prefixes prevent distinct entries from concatenating to the same string.
    return unhex(
        sha2(
            concat_ws(" ", length("execution_id"), length("status"), *LOG_ENTRY_KEY),
            256,
        )
    )


def log_entries(events: DataFrame) -> DataFrame:
    """Convert events to status log entries with a readable `message` and the `LOG_CONTEXT` columns."""
    status = col("status")
    payload = col("payload")
    run_time = coalesce(get_raw_field(payload, "execution_time"), lit("N/A"))
    error = coalesce(get_raw_field(payload, "error"), lit("Unknown error"))
    message = (
        when(status == "RUNNING", "Task started")
        .when(status == "RETRY", "Task retrying")
        .when(status == "SUCCESS", concat(lit("Task succeeded, time: "), run_time))
        .when(status == "FAILURE", concat(lit("Task failed: "), error))
        .otherwise(concat(lit("Task status changed: "), status))
    )
    return events.select(*LOG_ENTRY_KEY, message.alias("message"), *LOG_CONTEXT)


def hourly_delivery_metrics(messages: DataFrame) -> DataFrame:
    """Compute message volume, valid ratio and delivery latency in seconds per arrival hour and channel."""
    latencies = parse_messages(messages).select(
        expr(
            "make_timestamp_ntz(year(received_at), month(received_at), day(received_at), hour(received_at), 0, 0)"
        ),
        "channel",
        microseconds_between("event_time", "received_at"),
    )
    return (
        latencies.toDF("hour_start", "channel", "delay")
        .groupBy("hour_start", "channel")
        .agg(
            expr("count(*) as messages"),
            expr("count(delay) as valid_messages"),
            expr("count(delay) / count(*) as valid_share"),
            expr(
                f"count_if(delay >= {SLOW_DELIVERY_SECONDS} * 1000000) as slow_messages"
            ),
            expr("avg(delay) / 1e6 as mean_delay"),
            expr("max(delay) / 1e6 as max_delay"),
        )
    )


def find_single_channel_events(events: DataFrame) -> DataFrame:
    """Return events received on only one `channel`, with their `copies` and `first_received_at`."""
    delivery_stats = (
        with_event_key(events)
        .groupBy(*EVENT_KEY)
        .agg(
            F.min("channel").alias("channel"),
            F.max("channel").alias("last_channel"),
            count("*").alias("copies"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    return delivery_stats.filter("channel = last_channel").drop("last_channel")


def find_missing_stages(events: DataFrame) -> DataFrame:
    """Return the `stage` and `stage_no` of each expected event missing from a successful execution."""
    stages = lit(list(EXPECTED_STAGES))
    stage_bit = call_function(
        "shiftleft", lit(1), array_position(stages, col("stage")).cast("int")
    )
    stage_masks = events.groupBy("execution_id").agg(
        bool_or(col("status") == "SUCCESS").alias("succeeded"),
        bit_or(stage_bit).alias("seen"),
    )
    expected = stage_masks.filter("succeeded").select(
        "*", posexplode(stages).alias("index", "stage")
    )
    return expected.filter("getbit(coalesce(seen, 0), index + 1) = 0").selectExpr(
        "execution_id", "stage", "index + 1 as stage_no"
    )


def retries_and_failures(events: DataFrame) -> DataFrame:
    """Return execution, retry and failure counts and the last error for each `task_id` that retried or failed."""
    is_incident = col("status").isin("RETRY", "FAILURE")
    # Other events only contribute to the execution count, so they collapse to one row per execution.
    incident = when(is_incident, struct("event_time", "status", "stage")).alias(
        "incident"
    )
    deduplicated = (
        events.filter("task_id is not null")
        .select(
            "task_id",
            "execution_id",
            incident,
            when(is_incident, col("payload")).alias("payload"),
        )
        .groupBy("task_id", "execution_id", "incident")
        .agg(F.max("payload").alias("payload"))
    )
    task_stats = deduplicated.groupBy("task_id").agg(
        expr("count(distinct execution_id) as executions"),
        expr("count_if(incident.status = 'RETRY') as retries"),
        expr(
            "count_if(incident.status = 'FAILURE' and incident.stage = 'task_failed') as failed_attempts"
        ),
        expr(
            "count_if(incident.status = 'FAILURE' and incident.stage = 'task_failed_final') as final_failures"
        ),
        expr(
            "max(if(incident is null, null, struct(incident.event_time as time, payload))) as last"
        ),
    )
    return task_stats.filter("last is not null").select(
        *task_stats.columns[:-1],
        col("last.time").alias("last_error_at"),
        get_raw_field(col("last.payload"), "error").alias("last_error"),
        get_raw_field(col("last.payload"), "error_type").alias("last_error_type"),
    )
