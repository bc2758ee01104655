"""Check that processing messages over three runs with two crashes gives the same result as a single batch.

Input files for the later runs are timestamped one year before those of the first run.
"""

import json

import pytest

from partyframe.monitoring import events, executions
from partyframe.streaming import listeners, status
from partyframe.streaming.copies import deduplicate_locally
from tests.messages import JOB_SCHEMA, timestamp_at, make_duplicate, make_message
from tests.support import append_stream_files, assert_rows, table

WEEK = 7 * 24 * 3600
STARTED = make_message("e1", "RUNNING", 1, stage="task_started", progress=0)
SUCCEEDED = make_message("e1", "SUCCESS", 30, stage="task_completed", execution_time=29)
# Synthetic test message with a truncated JSON payload.
MALFORMED = make_message("e1", "FAILURE", 99)._replace(payload='{"stage": "task_fai')

INPUT_BATCHES = [
    [
        STARTED,
        STARTED,
        make_message("e2", "FAILURE", 20, error="lost"),
        MALFORMED,
        MALFORMED,
    ],
    [
        SUCCEEDED,
        make_duplicate(STARTED, 40),
        make_message("e2", "SUCCESS", 21, delay=WEEK),
        make_message("stranger", "RETRY", 5),
    ],
    [
        make_duplicate(SUCCEEDED),
        make_message("e1", "RUNNING", 2),
        make_message("e2", "RUNNING", 22),
        make_message("e3", "SUCCESS", 10),
    ],
]
DISTINCT_EVENTS = 8


@pytest.fixture
def listen(spark, tmp_path, run_in_steps):
    def run(create_job, crash_at, *args, **kwargs):
        source = str(tmp_path / "messages")
        folder = str(tmp_path / "job")
        batch_writes = (
            append_stream_files(table(spark, events.MESSAGE_SCHEMA, rows), source)
            for rows in INPUT_BATCHES
        )
        return run_in_steps(
            batch_writes,
            lambda: create_job(
                status.read_messages(spark, source), *args, folder, **kwargs
            ),
            crash_at,
        )

    return run


@pytest.fixture
def all_messages(spark):
    return table(spark, events.MESSAGE_SCHEMA, sum(INPUT_BATCHES, []))


def test_messages_are_routed_to_events_or_quarantine(listen, all_messages):
    job = listen(status.message_sorter, "quarantine")
    assert_rows(job.read("events"), events.valid_events(all_messages).collect())
    assert_rows(job.read("quarantine"), [(*MALFORMED, "bad_payload")] * 2)


@pytest.mark.parametrize("horizon", [None, "14 days"])
def test_deduplicates_events_without_dropping_late_arrivals(
    listen, all_messages, horizon
):
    deduplicated_df = listen(status.event_deduplicator, "events", horizon=horizon).read(
        "events"
    )
    all_events_df = events.with_event_key(events.valid_events(all_messages)).select(
        deduplicated_df.columns
    )
    assert deduplicated_df.count() == DISTINCT_EVENTS
    assert_rows(deduplicated_df, all_events_df.distinct().collect())


def test_logs_each_event_exactly_once(listen, all_messages):
    log_df = listen(status.status_logger, "log").read("log")
    assert_rows(
        log_df,
        events.log_entries(events.valid_events(all_messages)).distinct().collect(),
    )


def test_late_event_does_not_overwrite_newer_status(listen):
    latest_df = (
        listen(status.status_tracker, "latest")
        .read("latest")
        .select("execution_id", "status", "event_time")
    )
    expected = [
        ("e1", "SUCCESS", 30),
        ("e2", "RUNNING", 22),
        ("e3", "SUCCESS", 10),
        ("stranger", "RETRY", 5),
    ]
    assert_rows(
        latest_df,
        [
            (execution_id, state, timestamp_at(seconds))
            for execution_id, state, seconds in expected
        ],
    )


def test_hourly_metrics_include_late_data(listen, all_messages):
    assert_rows(
        listen(status.delivery_monitor, "hours").read("hours"),
        events.hourly_delivery_metrics(all_messages).collect(),
    )


def test_detects_overdue_executions(spark, listen):
    last_seen_df = listen(status.silence_monitor, "heard").read("heard")
    overdue_df = executions.overdue_executions(
        last_seen_df, table(spark, JOB_SCHEMA, [])
    )
    assert_rows(
        overdue_df.select("execution_id", "silent_seconds"),
        [("e2", WEEK - 1.0), ("stranger", WEEK + 16.0)],
    )


def test_job_rows_are_updated_only_by_newer_events(spark, listen):
    initial = [
        ("e1", "PENDING", None, None),
        ("e2", "RUNNING", timestamp_at(0), "{}"),
        ("e3", "RETRY", timestamp_at(10), "{}"),
    ]
    job = listen(listeners.job_listener, "log", table(spark, JOB_SCHEMA, initial))
    expected = [
        ("e1", "SUCCESS", timestamp_at(30), SUCCEEDED.payload),
        ("e2", "RUNNING", timestamp_at(22), "{}"),
        initial[2],
    ]
    assert_rows(
        job.read("jobs").select("execution_id", "status", "updated_at", "result_json"),
        expected,
    )
    assert (job.read("log").count(), job.read("quarantine").count()) == (
        DISTINCT_EVENTS,
        2,
    )


@pytest.mark.parametrize("crash_at", ["chains", "tasks"])
def test_chain_counts_increase_and_decrease_with_task_status(spark, listen, crash_at):
    chains = table(
        spark,
        "chain_id string, status string",
        [(name, "PENDING") for name in ("done", "again", "bare")],
    )
    rows = [
        ("e1", "done", "PENDING", timestamp_at(0)),
        ("e2", "again", "SUCCESS", timestamp_at(0)),
        ("e4", "again", "SUCCESS", timestamp_at(0)),
    ]
    tasks = table(
        spark,
        "execution_id string, chain_id string, status string, updated_at timestamp_ntz",
        rows,
    )
    result_df = (
        listen(listeners.chain_listener, crash_at, chains, tasks)
        .read("chains")
        .drop("given_status")
    )
    expected = [
        ("done", "SUCCESS", 1, 1, 0, 100.0),
        ("again", "PENDING", 2, 1, 0, 50.0),
        ("bare", "PENDING", 0, 0, 0, 0.0),
    ]
    assert_rows(result_df, expected)


def test_streams_envelopes_from_single_file(spark, tmp_path):
    envelope = {
        "execution_id": "e1",
        "status": "RETRY",
        "timestamp": STARTED.sent_at,
        "data": {"progress": 0.5},
    }
    (tmp_path / "published.jsonl").write_text(f"{json.dumps(envelope)}\nnot json\n")
    messages = status.read_messages(
        spark, str(tmp_path / "published.jsonl"), "envelope"
    )
    job = status.message_sorter(messages, str(tmp_path / "job")).catch_up()
    assert_rows(
        job.read("events").select("execution_id", "event_time", "progress"),
        [("e1", timestamp_at(1), 0.5)],
    )
    assert_rows(job.read("quarantine").select("payload"), [("not json",)])


def test_local_deduplication_reduces_duplicates_before_shuffle(spark):
    skewed_df = spark.range(60_000, numPartitions=3).selectExpr(
        "if(id % 1000 = 0, string(id), null) as key", "id"
    )
    result_df = deduplicate_locally(skewed_df, ["key"])
    assert (
        result_df.filter("key is not null").count() == 60
        and 1 <= result_df.filter("key is null").count() <= 6
    )


def test_invalid_messages_are_not_added_to_state_store(spark, tmp_path):
    append_stream_files(
        table(spark, events.MESSAGE_SCHEMA, INPUT_BATCHES[0]),
        str(tmp_path / "messages"),
    )
    messages = status.read_messages(spark, str(tmp_path / "messages"))
    query = listeners.job_listener(
        messages, table(spark, JOB_SCHEMA, []), str(tmp_path / "job")
    ).start()
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 2
