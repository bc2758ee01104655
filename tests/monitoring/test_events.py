import json

import pytest
from pyspark.sql.functions import expr, lit

from partyframe.monitoring import envelopes, events, executions
from tests.messages import JOB_SCHEMA, timestamp_at, make_duplicate, make_message
from tests.support import assert_rows, make_column_df, table, collect_column


@pytest.fixture
def raw(spark):
    return lambda *messages: table(spark, events.MESSAGE_SCHEMA, messages)


@pytest.fixture
def valid(raw):
    return lambda *messages: events.valid_events(raw(*messages))


def test_parse_messages_reports_first_validation_error(raw):
    # These malformed messages are synthetic test data.
    valid_message = make_message("e1", "paused", 20.5, stage="a", progress=1)
    invalid_timestamps = [
        None,
        "2026-02-30T00:00:00",
        "2026-03-08T24:00:00",
        "2026-03-08T10:00:60",
        "0000-01-01T00:00:00",
    ]
    invalid_timestamps += [
        f"2026-03-08T10:00:00{suffix}" for suffix in (".5", "z", "ZZ", "+00:00", "\n")
    ] + ["2026-03-08 10:00:00"]
    invalid_cases = {
        valid_message._replace(execution_id=None, status=None): "no_execution_id",
        valid_message._replace(status=None, sent_at=""): "no_status",
        **{
            valid_message._replace(sent_at=text, payload=None): "bad_time"
            for text in invalid_timestamps
        },
        **{
            valid_message._replace(payload=text): "bad_payload"
            for text in (None, "[]", valid_message.payload[:-1])
        },
    }
    expected = [
        (*message, problem, None, None, None, None)
        for message, problem in invalid_cases.items()
    ]
    assert_rows(
        events.parse_messages(raw(valid_message, *invalid_cases)),
        [(*valid_message, None, timestamp_at(20.5), "a", 1.0, None), *expected],
    )


def test_converts_envelopes_to_messages(spark):
    message = make_message("e1", "RUNNING", 20, delay=0, stage="a")._replace(
        payload='{"stage":"a"}'
    )
    envelope = json.dumps(
        message._asdict() | {"timestamp": message.sent_at, "data": {"stage": "a"}},
        default=str,
    )
    envelopes_df = make_column_df(spark, [envelope.encode(), b"{cut"], "binary")
    arrival_time = expr(f"timestamp'{timestamp_at(20)}Z'")
    malformed_row = (
        None,
        None,
        None,
        None,
        None,
        "{cut",
        None,
        None,
        "queue",
        timestamp_at(20),
    )
    assert_rows(
        envelopes.envelopes_to_messages(envelopes_df, "x", lit("queue"), arrival_time),
        [message, malformed_row],
    )


def test_decode_envelopes_validates_field_types(spark):
    # These edge-case and malformed envelopes are synthetic test data.
    prefix = '{"execution_id": "e", "status": "NaN", "timestamp": "2025-03-09T02:30:00"'
    cases = {
        prefix
        + ', "task_id": 7, "data": {"progress": "1", "x": NaN, "stage": "a", "stage": "b"}}': None,
        prefix + ', "data": {"x": Infinity}}': "bad_json",
        prefix + ', "data": {}} and more': "bad_json",
        prefix + ', "data": {}, "execution_id": NaN}': "no_execution_id",
        prefix + ', "data": {}, "status": 200, "Status": "OK"}': "no_status",
        prefix + ', "data": {}, "timestamp": "2025-02-30T00:00:00"}': "bad_time",
        prefix + ', "data": "{}"}': "bad_payload",
    }
    decoded_df = envelopes.decode_envelopes(make_column_df(spark, cases, "string"), "x")
    assert collect_column(decoded_df, "problem") == list(cases.values())
    valid_row = decoded_df.filter("id = 0").first()
    assert (
        valid_row.status,
        valid_row.task_id,
        valid_row.progress,
        valid_row.stage,
    ) == ("NaN", None, None, "b")
    assert '"x":NaN' in valid_row.payload.replace(" ", "")


def test_log_entries_format_message_by_status(valid):
    cases = {
        make_message("e", "RUNNING", 0): "Task started",
        make_message("e", "RETRY", 0): "Task retrying",
        make_message(
            "e", "SUCCESS", 0, execution_time=12.0
        ): "Task succeeded, time: 12.0",
        make_message(
            "e", "SUCCESS", 0, result={"execution_time": 1}
        ): "Task succeeded, time: N/A",
        make_message(
            "e", "FAILURE", 0, error='no "x"\nfound'
        ): 'Task failed: no "x"\nfound',
        make_message("e", "FAILURE", 0, error=None): "Task failed: Unknown error",
        make_message("e", "success", 0): "Task status changed: success",
    }
    assert_rows(
        events.log_entries(valid(*cases)).select("message"), zip(cases.values())
    )


def test_hourly_delivery_metrics_ignore_session_daylight_saving_time(raw):
    messages = [
        make_message("e", "RUNNING", 9.5, delay=1),
        make_message("e", "RUNNING", 50, delay=-3),
        make_message(None, None, 60),
    ]
    assert_rows(
        events.hourly_delivery_metrics(raw(*messages)),
        [(timestamp_at(10), "queue", 3, 2, 2 / 3, 1, -1.0, 1.0)],
    )


def test_single_channel_check_counts_late_duplicates_but_not_malformed_ones(valid):
    dual_channel = make_message("e", "RUNNING", 1, stage="a")
    single_channel = make_message("e", "RUNNING", 2)
    result_df = events.find_single_channel_events(
        valid(
            dual_channel,
            make_duplicate(dual_channel, 6e5),
            single_channel,
            single_channel,
            make_duplicate(single_channel)._replace(payload=""),
        )
    )
    assert_rows(
        result_df,
        [("e", "RUNNING", "", timestamp_at(2), "queue", 2, timestamp_at(2.25))],
    )


def test_reports_missing_stages_only_for_successful_executions(valid):
    stage_messages = [
        make_message("done", "RUNNING", 1, stage=stage)
        for stage in [*events.EXPECTED_STAGES[1:-1], "other"]
    ]
    result_df = events.find_missing_stages(
        valid(
            *stage_messages,
            make_message("done", "SUCCESS", 2),
            make_message("open", "RUNNING", 1),
        )
    )
    assert_rows(
        result_df, [("done", "queue_task_started", 1), ("done", "task_execution", 7)]
    )


def test_retries_and_failures_are_deduplicated(valid):
    failure = make_message("e1", "FAILURE", 1, stage="task_failed", error="first")
    retry = make_message("e1", "RETRY", 2)
    final_failure = make_message(
        "e1",
        "FAILURE",
        3,
        stage="task_failed_final",
        error="last",
        error_type="OSError",
    )
    successes = [
        make_message("e2", "SUCCESS", 9),
        make_message("e3", "SUCCESS", 9)._replace(task_id="t2"),
    ]
    result_df = events.retries_and_failures(
        valid(failure, make_duplicate(failure), retry, retry, final_failure, *successes)
    )
    assert_rows(result_df, [("t1", 2, 1, 1, 1, timestamp_at(3), "last", "OSError")])


def test_latest_events_break_timestamp_ties_by_success_then_failure(valid):
    statuses_by_id = {
        "a": ["running", "FAILURE", "SUCCESS"],
        "b": ["running", "FAILURE"],
        "c": ["RETRY", "RUNNING"],
    }
    latest_df = events.latest_events(
        valid(
            *[
                make_message(execution_id, status, 5)
                for execution_id, statuses in statuses_by_id.items()
                for status in statuses
            ]
        )
    )
    assert_rows(
        latest_df.select("execution_id", "status"),
        [
            (execution_id, statuses[-1])
            for execution_id, statuses in statuses_by_id.items()
        ],
    )


def test_status_mismatches_identify_stale_source(spark, valid):
    job_rows = [
        ("old", "PENDING", None),
        ("new", "RUNNING", timestamp_at(5)),
        ("same", "SUCCESS", timestamp_at(0)),
        ("mute", "RETRY", None),
    ]
    jobs_df = table(spark, JOB_SCHEMA, [(*job, None) for job in job_rows])
    events_df = valid(
        *[
            make_message(execution_id, "SUCCESS", 5)
            for execution_id in ("old", "new", "same", "stranger")
        ]
    )
    expected = [
        ("old", "table_behind"),
        ("new", "events_behind"),
        ("stranger", "unknown_execution"),
    ]
    assert_rows(
        executions.find_status_mismatches(jobs_df, events_df).select(
            "execution_id", "finding"
        ),
        expected,
    )


def test_inactivity_is_measured_against_latest_arrival_of_any_message(spark, raw):
    messages = [
        make_message(execution_id, "RUNNING", 0)
        for execution_id in ("dead", "ended", "stored")
    ]
    messages += [
        make_message("on the limit", "RETRY", 1),
        make_message("ended", "FAILURE", 1),
        make_message(None, None, 3901, delay=0),
    ]
    activity_df = executions.latest_activity(events.parse_messages(raw(*messages)))
    jobs_df = table(spark, JOB_SCHEMA, [("stored", "SUCCESS", None, None)])
    assert_rows(
        executions.overdue_executions(activity_df, jobs_df),
        [("dead", "RUNNING", timestamp_at(0), 3901.0)],
    )
