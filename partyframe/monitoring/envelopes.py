"""Parse worker status messages. Each is a JSON envelope with a `timestamp` and a payload in `data`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    isnull,
    lit,
    when,
)

from partyframe.functions.columns import column
from partyframe.functions.json_text import (
    parse_tagged_object,
    as_text,
    evaluate_once,
    with_json_members,
    unmask_nan,
    mask_nan,
)
from partyframe.monitoring.events import parse_sent_at

_STRING_FIELDS = (
    "execution_id",
    "task_id",
    "subtask_id",
    "status",
    "worker_container",
    "task_name",
)
DECODED_COLUMNS = [
    *_STRING_FIELDS,
    "event_time",
    "payload",
    "stage",
    "error",
    "progress",
]


def decode_envelopes(df: DataFrame, message_col: str = "message") -> DataFrame:
    """Add `problem` and the `DECODED_COLUMNS`, which are null for invalid messages. Supports streaming.

    `problem` is the first failed check among `bad_json`, `no_execution_id`, `no_status`, `bad_time` and
    `bad_payload`, or null. Fields of the wrong type are treated as missing, and unquoted `NaN` is allowed.
    """
    parsed_df = _parse_envelope_json(df, column(message_col)).withColumn(
        "_data", evaluate_once(parse_tagged_object(col("_envelope.data")))
    )
    fields = {name: _get_string_field(name) for name in _STRING_FIELDS} | {
        "event_time": parse_sent_at(_get_string_field("timestamp")),
        "payload": _extract_payload(nan="NaN"),
        "stage": as_text(col("_data.stage")),
        "error": as_text(col("_data.error")),
        "progress": col("_data.progress").try_cast("double"),
    }
    not_null_checks = {
        "bad_json": col("_envelope"),
        "no_execution_id": fields["execution_id"],
        "no_status": fields["status"],
        "bad_time": fields["event_time"],
        "bad_payload": col("_data"),
    }
    error_code = coalesce(
        *[when(value.isNull(), code) for code, value in not_null_checks.items()]
    )
    decoded_cols = {
        name: when(isnull("problem"), value) for name, value in fields.items()
    }
    return (
        parsed_df.withColumn("problem", error_code)
        .withColumns(decoded_cols)
        .drop("_json", "_envelope", "_data")
    )


def envelopes_to_messages(
    df: DataFrame, message_col: str, channel: Column, received_at: Column
) -> DataFrame:
    """Convert envelopes, such as Kafka values, to the `MESSAGE_SCHEMA` that all listeners consume.

    A malformed envelope becomes the payload of a message without IDs, so it is quarantined intact.
    An envelope whose `data` is not an object is also preserved as the payload, wrapped in an array.
    Unquoted `NaN` becomes null. `received_at` must be a timezone-aware timestamp.
    """
    raw_df = df.select(
        column(message_col).cast("string").alias("text"),
        channel.alias("channel"),
        received_at.alias("time"),
    )
    *header_cols, container, task_name = [
        _get_string_field(name).alias(name) for name in _STRING_FIELDS
    ]
    payload = (
        when(isnull("_envelope"), col("text"))
        .when(col("_envelope.data").startswith("{"), _extract_payload(nan="null"))
        .otherwise(concat(lit("["), "text", lit("]")))
    )
    return _parse_envelope_json(raw_df, col("text")).select(
        *header_cols,
        _get_string_field("timestamp").alias("sent_at"),
        payload.alias("payload"),
        container,
        task_name,
        "channel",
        expr(
            "timestampadd(microsecond, unix_micros(time), timestamp_ntz'1970-01-01') as received_at"
        ),
    )


def _parse_envelope_json(df: DataFrame, raw_json: Column) -> DataFrame:
    return with_json_members(
        df.withColumn("_json", mask_nan(raw_json)), "_json", "_envelope"
    )


def _get_string_field(name: str) -> Column:
    return as_text(col("_envelope")[name])


def _extract_payload(nan: str) -> Column:
    return unmask_nan(from_json("_json", "data string")["data"], nan)
