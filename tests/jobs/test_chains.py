import time

import pytest

from partyframe.jobs.catalog import JOBS
from partyframe.jobs.chains import cancel_chain, chain_status, run_chain
from partyframe.jobs.runner import RequestRunner


@pytest.fixture
def ran(monkeypatch, runner):
    """Register a stub job that only performs its configured `action`, and return the list of executed task names."""
    executed_tasks = []
    actions = {
        "fail": lambda: 1 / 0,
        "cancel": lambda: cancel_chain(runner, "c1"),
        "sleep": lambda: time.sleep(2),
    }

    def run_stub_job(spark, config):
        executed_tasks.append(config.text("name"))
        actions.get(config.optional("action"), dict)()
        return {"name": config.text("name")}

    monkeypatch.setitem(JOBS, "probe", run_stub_job)
    return executed_tasks


def make_task(name, depends_on="", action=None):
    config = {"task_type": "probe", "name": name, "action": action}
    return {"subtask_id": name, "depends_on": list(depends_on), "task_config": config}


def chain(*tasks, **options):
    return {"chain_id": "c1", "tasks": list(tasks), "options": options}


def status_initials(state):
    return "".join(
        task_state["status"][0] for _, task_state in sorted(state["tasks"].items())
    )


def test_tasks_run_in_dependency_order(runner, ran):
    state = run_chain(
        runner,
        chain(
            make_task("d", "bc"),
            make_task("b", "a"),
            make_task("c", "a"),
            make_task("a"),
        ),
    )
    assert "".join(ran) in ("abcd", "acbd")
    assert (state["status"], state["progress"]) == ("SUCCESS", 100) and chain_status(
        runner, "c1"
    ) == state


def test_new_runner_resumes_and_skips_completed_tasks(spark, runner, ran):
    failed = run_chain(
        runner, chain(make_task("a"), make_task("b", "a", "fail"), make_task("c", "b"))
    )
    assert (failed["status"], status_initials(failed)) == ("FAILURE", "SFP")
    resumed = run_chain(
        RequestRunner(spark, runner.folder),
        chain(make_task("a"), make_task("b", "a"), make_task("c", "b")),
    )
    assert (resumed["attempt"], status_initials(resumed), "".join(ran)) == (
        2,
        "SSS",
        "abbc",
    )
    assert resumed["tasks"]["a"] == {
        "status": "SUCCESS",
        "executed": False,
        "result": {"name": "a"},
    }


def test_resume_rejects_config_change_for_completed_task(runner, ran):
    run_chain(runner, chain(make_task("a")))
    with pytest.raises(ValueError, match="other settings"):
        run_chain(runner, chain(make_task("a", action="fail")))


@pytest.mark.parametrize(
    ("stop_on_error", "expected"), [(True, "FSPP"), (False, "FSPS")]
)
def test_failure_stops_chain_or_only_downstream_tasks(
    runner, ran, stop_on_error, expected
):
    tasks = [
        make_task("a", action="fail"),
        make_task("b"),
        make_task("c", "a"),
        make_task("d", "b"),
    ]
    assert (
        status_initials(run_chain(runner, chain(*tasks, stop_on_error=stop_on_error)))
        == expected
    )


def test_cancelled_chain_starts_no_new_tasks(runner, ran):
    state = run_chain(
        runner, chain(make_task("a", action="cancel"), make_task("b", "a"))
    )
    assert (state["status"], status_initials(state)) == ("CANCELLED", "SP")
    with pytest.raises(ValueError, match="already ended"):
        cancel_chain(runner, "c1")


def test_timed_out_chain_starts_no_new_jobs(runner, ran):
    state = run_chain(
        runner, chain(make_task("a", action="sleep"), make_task("b", "a"), timeout=1.5)
    )
    assert ran == ["a"] and state["tasks"]["b"]["error_type"] == "TimeoutError"


def test_accepts_config_nested_in_task_params(runner, ran):
    nested_task = {
        "task_id": "a",
        "task_params": {"task_config": make_task("a")["task_config"]},
    }
    assert (
        status_initials(run_chain(runner, chain(nested_task, make_task("b", "a"))))
        == "SS"
    )


@pytest.mark.parametrize(
    ("faulty", "message"),
    [
        (chain(), "one or more tasks"),
        (chain(make_task("a"), make_task("b", "x")), r"unknown dependencies: \['x'\]"),
        (chain(make_task("a"), make_task("b", "c"), make_task("c", "b")), "cycle"),
        (chain(make_task("a", "a")), "cycle"),
        (chain(make_task("a"), make_task("a")), "used twice"),
        (chain(make_task("a"), timeout=0), "timeout"),
    ],
)
def test_rejects_invalid_chain_before_execution(runner, ran, faulty, message):
    with pytest.raises(ValueError, match=message):
        run_chain(runner, faulty)
    with pytest.raises(ValueError, match="there is no chain"):
        chain_status(runner, "c1")
    assert not ran
