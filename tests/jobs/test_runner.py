import json
import time
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from partyframe.jobs.catalog import JOBS
from partyframe.monitoring.events import EXPECTED_STAGES, MESSAGE_SCHEMA, valid_events


def make_request(task_config, execution_id="e1"):
    return {
        "task_id": "t1",
        "subtask_id": "s1",
        "execution_id": execution_id,
        "task_config": task_config,
    }


def published_stages(publish):
    return [
        json.loads(call.args[0]["payload"])["stage"] for call in publish.call_args_list
    ]


def test_successful_job_saves_result_and_publishes_stage_events(
    spark, runner, intersection
):
    outcome = runner.run(
        json.dumps(
            make_request(intersection) | {"init_config": {"parties": ["bank", "shop"]}}
        )
    )
    assert (
        outcome["status"] == "success" and outcome["result"]["intersection_count"] == 60
    )
    assert (
        outcome["task_metadata"].items()
        >= {"task_id": "t1", "execution_id": "e1", "task_type": "psi"}.items()
    )
    assert 0 < outcome["performance_metrics"]["algorithm_exec_percentage"] <= 100
    assert json.loads(Path(runner.folder, "results", "e1.json").read_text()) == outcome

    events = (
        valid_events(spark.read.json(f"{runner.folder}/events", MESSAGE_SCHEMA))
        .orderBy("event_time")
        .collect()
    )
    assert [event.stage for event in events] == [*EXPECTED_STAGES, "task_completed"]
    assert (events[-1].status, events[-1].progress) == ("SUCCESS", 1)


@pytest.mark.parametrize(
    ("faulty", "message"),
    [
        ("{not json", "not JSON"),
        ("[]", "JSON object"),
        ({"task_id": "t1", "execution_id": "e1"}, "subtask_id, task_config"),
        (make_request("psi"), "task_config must be an object"),
        (make_request({"task_type": "PSI"}), "unknown task_type 'PSI'"),
        (
            make_request({"task_type": "vif"}, "../../escape"),
            "missing field: input_data",
        ),
    ],
)
def test_invalid_request_fails_without_retry(runner, faulty, message):
    publish = Mock()
    outcome = replace(runner, publish=publish).run(faulty)
    assert (outcome["status"], outcome["error_type"]) == (
        "failure",
        "ValueError",
    ) and message in outcome["error"]
    assert published_stages(publish)[
        -1
    ] == "task_failed_final" and "task_retrying" not in published_stages(publish)
    assert len(list(Path(runner.folder, "results").glob("*.json"))) == 1


@pytest.mark.parametrize(("outages", "status"), [(1, "success"), (2, "failure")])
def test_setup_error_is_retried_once(runner, intersection, outages, status):
    publish = Mock()
    cluster_check = Mock(
        side_effect=[ConnectionError("no executors")] * outages + [None]
    )
    outcome = replace(runner, publish=publish, cluster_check=cluster_check).run(
        make_request(intersection)
    )
    assert (
        outcome["status"],
        outcome["task_metadata"]["retry_count"],
        cluster_check.call_count,
    ) == (status, 1, 2)
    assert published_stages(publish).count("task_retrying") == 1


def test_status_publish_error_does_not_fail_job(runner, intersection):
    assert (
        replace(runner, publish=Mock(side_effect=OSError)).run(
            make_request(intersection)
        )["status"]
        == "success"
    )


def test_job_is_cancelled_on_timeout(spark, runner, monkeypatch):
    monkeypatch.setitem(
        JOBS,
        "endless",
        lambda session, _: session.range(10**15).selectExpr("max(hash(id))").first(),
    )
    publish, start_time = Mock(), time.monotonic()
    outcome = replace(runner, publish=publish, time_limit=1).run(
        make_request({"task_type": "endless"})
    )
    assert (
        outcome["error_type"] == "TimeoutError" and time.monotonic() - start_time < 30
    )
    assert published_stages(publish)[-2:] == ["task_timeout", "task_failed_final"]
    assert spark.range(3).count() == 3
