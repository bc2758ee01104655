"""Check queries over raw CSV lines and JSON messages against Python reference implementations."""

import json
import re
from datetime import datetime

import numpy as np

from partyframe.queries.dataset import PROFILE_COLUMNS
from partyframe.queries.party_files import KEYLESS_FILES, vertical_assemble_by_position
from partyframe.queries.streams import status_envelope_stream
from partyframe.queries.workflows import EXPORTS, workflow_plain_csv
from tests.brute_force import clipped_line, run_gradient_descent
from tests.csv_oracle import read_typed_records
from tests.support import assert_rows, database

STRING_FIELDS = (
    "execution_id",
    "task_id",
    "subtask_id",
    "status",
    "worker_container",
    "task_name",
)


def test_keyless_files_are_joined_by_position(spark, tables):
    left_records, right_records = (
        list(read_typed_records(tables, *file)) for file in KEYLESS_FILES.values()
    )
    pairs = (
        zip(left_records, right_records)
        if len(left_records) == len(right_records)
        else []
    )
    names = [name for _, schema in KEYLESS_FILES.values() for name in schema]
    expected = [
        (row_no, *map((left | right).get, names), left_error, right_error)
        for row_no, ((left, left_error), (right, right_error)) in enumerate(pairs, 1)
    ]
    assert_rows(vertical_assemble_by_position(spark, str(tables)), expected)


def test_plain_csv_workflow_matches_reference(spark, tables):
    lender, owner = (
        {
            values["uid"]: values
            for values, error in reversed(list(read_typed_records(tables, *file)))
            if not error
        }
        for file in EXPORTS.values()
    )
    rows = [
        lender[uid] | owner[uid] for uid in lender if uid is not None and uid in owner
    ]
    features = np.array(
        [[row[name] for name in PROFILE_COLUMNS] for row in rows], float
    )
    features = (features - np.nanmean(features, axis=0)) / np.nanstd(features, axis=0)
    labels = np.array([{"0": 0, "1": 1}.get(row["label"]) for row in rows], float)
    is_complete = ~np.isnan(features.sum(axis=1) + labels)
    *weights, bias = run_gradient_descent(
        features[is_complete], labels[is_complete], epochs=3, rate=0.1
    )
    codes = {
        branch: code
        for code, branch in enumerate(sorted({row["branch"] or "nan" for row in rows}))
    }
    numeric_outputs = np.column_stack(
        [features, clipped_line(features @ weights + bias)]
    )
    expected = [
        (row["uid"], row["remark"], codes[row["branch"] or "nan"], *numeric_values)
        for row, numeric_values in zip(
            rows, np.where(np.isnan(numeric_outputs), None, numeric_outputs).tolist()
        )
    ]
    assert_rows(workflow_plain_csv(spark, str(tables)), expected)


def decode_message(message):
    def get_field(document, name, *types):
        return document.get(name) if type(document.get(name)) in types else None

    try:
        envelope = json.loads(message)
    except (TypeError, ValueError):
        return "bad_json"
    if not isinstance(envelope, dict):
        return "bad_json"
    for name in ("execution_id", "status"):
        if get_field(envelope, name, str) is None:
            return f"no_{name}"
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?)Z?",
        get_field(envelope, "timestamp", str) or "",
    )
    try:
        event_time = datetime.fromisoformat(match[1] if match else "")
    except ValueError:
        return "bad_time"
    if (data := get_field(envelope, "data", dict)) is None:
        return "bad_payload"
    details = (
        get_field(data, "stage", str),
        get_field(data, "error", str),
        get_field(data, "progress", int, float),
    )
    return (
        *[get_field(envelope, name, str) for name in STRING_FIELDS],
        event_time,
        json.dumps(data),
        *details,
    )


def test_published_messages_are_decoded_or_quarantined(spark, tables):
    messages = dict(
        database(tables)
        .sql("select message_id, message from status_messages")
        .fetchall()
    )
    rows = status_envelope_stream(spark, str(tables)).collect()
    assert sorted(row.message_id for row in rows) == sorted(messages)
    for row in rows:
        actual = row.problem or (
            *row[1:8],
            json.dumps(json.loads(row.payload)),
            *row[9:12],
        )
        assert actual == decode_message(messages[row.message_id])
        assert not row.problem or set(row[1:12]) == {None}
