"""Synthetic status messages and job rows for tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from typing import NamedTuple

# Ten seconds before the daylight saving time (DST) gap in the test time zone.
START = datetime(2026, 3, 8, 1, 59, 50)

JOB_SCHEMA = (
    "execution_id string, status string, updated_at timestamp_ntz, result_json string"
)


class Message(NamedTuple):
    execution_id: str | None
    task_id: str | None
    subtask_id: str
    status: str | None
    sent_at: str | None
    payload: str | None
    worker_container: str
    task_name: str
    channel: str
    received_at: datetime


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_message(
    execution_id, status, sent_offset, channel="queue", delay=0.25, **payload
) -> Message:
    """Build a message sent `sent_offset` seconds after `START`."""
    sent_at = timestamp_at(sent_offset).isoformat()
    received_at = timestamp_at(sent_offset + delay)
    return Message(
        execution_id,
        "t1",
        "s1",
        status,
        sent_at,
        json.dumps(payload),
        "w1",
        "run",
        channel,
        received_at,
    )


def make_duplicate(original: Message, delay: float = 0) -> Message:
    """Return a duplicate of the message on the pubsub channel, where `sent_at` has a "Z" suffix."""
    received_at = original.received_at + timedelta(seconds=delay)
    return original._replace(
        channel="pubsub", sent_at=f"{original.sent_at}Z", received_at=received_at
    )
