import json

import pytest

from partyframe.monitoring import chains, executions, requests
from tests.messages import timestamp_at
from tests.support import assert_rows, table

REQUEST = dict.fromkeys(requests.STORED_REQUEST_FIELDS)
PATHS = {"b": "/b.csv", "a": "/a.csv"}
INTERSECTION = {
    "task_type": "psi",
    "keys": {"a": ["id"], "b": ["id"]},
    "input_paths": PATHS,
    "output_paths": PATHS,
}


def make_jobs_df(spark, column, documents):
    json_strings = [
        json.dumps(document) if isinstance(document, dict) else document
        for document in documents
    ]
    rows = [
        (index, "psi", json_string) for index, json_string in enumerate(json_strings)
    ]
    return table(spark, f"execution_id int, task_type string, {column} string", rows)


@pytest.fixture
def chain_table(spark):
    rows = [
        ("sound", "RUNNING", timestamp_at(0), None),
        ("loop", "SUCCESS", timestamp_at(0), timestamp_at(30.5)),
        ("bare", "success", None, None),
    ]
    schema = "chain_id string, status string, started_at timestamp_ntz, completed_at timestamp_ntz"
    return table(
        spark, schema, [*rows, ("lost", "FAILURE", timestamp_at(1), timestamp_at(1.5))]
    )


@pytest.fixture
def task_table(spark):
    error = json.dumps({"type": "OSError", "message": None})
    rows = [
        ("sound", "a", None, "SUCCESS", "parallel", None, None),
        ("sound", "b", [None], "FAILURE", None, None, error),
        ("sound", "c", ["a", "a"], "PENDING", None, None, None),
        ("sound", "d", ["c"], "PENDING", None, None, None),
        ("sound", "e", ["b", "d"], "PENDING", None, True, None),
        ("loop", "a", ["a"], "FAILURE", "sequential", True, error),
        ("lost", "a", ["a", "b"], "PENDING", None, False, None),
        ("orphan", "a", [], "FAILURE", None, None, "not json"),
    ]
    schema = (
        "execution_id string, chain_id string, subtask_id string, depends_on array<string>, status string,"
        " execution_mode string, is_callback boolean, error_json string"
    )
    return table(spark, schema, [(f"{row[0]}/{row[1]}", *row) for row in rows])


def test_request_audit_reports_first_failed_check(spark):
    cases = [
        (None, "unreadable", None),
        ("[1]", "unreadable", None),
        ({"task_id": None, "task_config": {}}, "missing_field", "subtask_id"),
        *(
            (REQUEST | {"task_config": config}, "no_task_type", None)
            for config in (None, "psi", {"task_type": ""})
        ),
        *(
            (
                REQUEST | {"task_config": {"task_type": task_type}},
                "unknown_task_type",
                None,
            )
            for task_type in ("PSI", 7, ["psi"])
        ),
        (REQUEST | {"task_config": INTERSECTION}, "ok", None),
    ]
    result_df = requests.audit_requests(
        make_jobs_df(spark, "params", [case[0] for case in cases]), ["psi"]
    )
    assert_rows(result_df, [(index, *case[1:]) for index, case in enumerate(cases)])


def test_intersection_request_audit_reports_first_failed_check(spark):
    override_cases = [
        *(({"receiver": receiver}, "ok") for receiver in ("a", "", None)),
        *(({"keys": keys}, "not_object") for keys in (None, ["id"], '{"a": ["id"]}')),
        ({"keys": {}, "receiver": "c"}, "empty"),
        ({"output_paths": {"a": "/a", "B": "/b"}}, "party_mismatch"),
        *(({"receiver": receiver}, "bad_receiver") for receiver in ("A", 1)),
        *(
            ({"keys": {"a": ["id"], "b": entry}}, "bad_keys")
            for entry in ([], "id", None)
        ),
        *(
            ({"input_paths": PATHS | {"b": entry}}, "bad_path")
            for entry in ("", 7, None)
        ),
    ]
    cases = [
        (INTERSECTION | overrides, verdict) for overrides, verdict in override_cases
    ]
    cases += [({"task_type": "psi", "keys": None}, "missing_field")]
    documents = [{"task_config": config} for config, _ in cases] + [
        {"task_config": {"task_type": "vif"}},
        "{cut",
    ]
    expected = [
        (index, verdict, 2 if verdict == "ok" else None)
        for index, (_, verdict) in enumerate(cases)
    ]
    assert_rows(
        requests.audit_intersection_requests(make_jobs_df(spark, "params", documents)),
        expected,
    )


def test_duplicate_json_keys_use_last_value(spark):
    config = '{"task_type": "vif", "sort": true, "sort": false, "keys": {"a": [], "a": ["id"]}, '
    config += (
        '"input_paths": {"a": "/a"}, "output_paths": {"a": "/b"}, "task_type": "psi"}'
    )
    request_fields = "".join(
        f'"{name}": {{"a": 1, "a": 2}}, ' for name in requests.STORED_REQUEST_FIELDS
    )
    jobs_df = make_jobs_df(
        spark, "params", [f'{{{request_fields}"task_config": {config}}}']
    )
    assert_rows(requests.audit_requests(jobs_df, ["psi"]), [(0, "ok", None)])
    assert_rows(requests.audit_intersection_requests(jobs_df), [(0, "ok", 1)])


def test_phase_durations_round_only_final_values(spark):
    metrics = [
        {
            "total_execution_time": 2,
            "cluster_init_time": 0.125,
            "device_init_time": 0.004,
            "algorithm_exec_time": 3,
        },
        {"total_execution_time": 0, "cluster_init_time": None},
        {"total_execution_time": "2"},
        None,
    ]
    expected = [
        (0, "psi", 2.0, 0.12, 0.0, 3.0, -1.13, 6.2, 0.2, 150.0),
        (1, "psi", *[0.0, None, None, None] * 2),
    ]
    assert_rows(
        executions.phase_durations(make_jobs_df(spark, "performance_metrics", metrics)),
        expected,
        tolerance=0,
    )


def test_chain_metrics(chain_table, task_table):
    assert_rows(chains.summarize_chains(chain_table), [(4, 1, 0.25, 15.5)])
    assert_rows(
        chains.size_distribution(chain_table, task_table),
        [(0, 1, 0.25), (1, 2, 0.5), (5, 1, 0.25)],
    )
    assert_rows(
        chains.failure_reasons(task_table),
        [("OSError", "unknown", 2, 2), ("unknown", "unknown", 1, 1)],
    )


def test_validates_and_classifies_chains(chain_table, task_table):
    expected = [
        ("sound", "ok", "complex"),
        ("loop", "cycle", "chord"),
        ("lost", "unknown_dependency", "sequential"),
        ("bare", "empty", "sequential"),
    ]
    assert_rows(chains.validate_chains(chain_table, task_table), expected)


def test_pending_tasks_are_ready_waiting_or_blocked(task_table):
    expected = [
        ("sound/c", "ready", 0),
        ("sound/d", "waiting", 0),
        ("sound/e", "blocked", 1),
        ("lost/a", "waiting", 0),
    ]
    assert_rows(
        chains.pending_tasks(task_table).drop("chain_id", "subtask_id"), expected
    )


def test_dependency_edges_are_deduplicated_and_include_state(task_table):
    valid_edges = [
        ("a", "c", "met"),
        ("c", "d", "open"),
        ("b", "e", "failed"),
        ("d", "e", "open"),
    ]
    invalid_edges = [
        ("loop", "a", "a", "failed"),
        ("lost", "a", "a", "open"),
        ("lost", "b", "a", "unknown"),
    ]
    assert_rows(
        chains.dependency_edges(task_table),
        [*(("sound", *edge) for edge in valid_edges), *invalid_edges],
    )
