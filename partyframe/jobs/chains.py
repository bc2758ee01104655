"""Run a DAG of dependent jobs as a resumable chain.

A chain has a `chain_id` and `tasks`, each with a `subtask_id`, a `task_config` and upstream task ids in
`depends_on`. A task may instead be identified by `task_id` and nest its config under `task_params`.
Tasks run in topological levels, concurrently within each level. Rerunning the chain, from any
process, skips tasks that have already succeeded. The chain's `options` are:

- `stop_on_error`: by default, a failure stops the chain after the current level. If false, only
  downstream tasks are skipped.
- `timeout`: the time limit in seconds for one attempt of the whole chain.
"""

from __future__ import annotations

import math
import time
from collections.abc import Mapping
from dataclasses import dataclass, replace
from graphlib import CycleError, TopologicalSorter
from typing import Any

from partyframe.jobs.config import JobConfig
from partyframe.jobs.runner import RequestRunner
from partyframe.session import map_concurrently
from partyframe.sources.files import FileSystemClient, json_round_trip, file_name_for


@dataclass(frozen=True)
class _Task:
    needs: list[str]
    config: Mapping[str, Any]


def run_chain(runner: RequestRunner, chain: Mapping[str, Any]) -> dict[str, Any]:
    """Run or resume a chain and return its `status`, `attempt` number and the state of all `tasks`."""
    config = JobConfig(chain, "a chain")
    chain_id = config.text("chain_id")
    tasks = _parse_tasks(config.required("tasks"))
    levels = _topological_levels(tasks)
    options = JobConfig(config.mapping("options"))
    stop_on_error = options.flag("stop_on_error", default=True)
    deadline = time.monotonic() + options.positive_number("timeout", default=math.inf)

    state_store = _ChainStateStore(runner, chain_id)
    states = {
        name: state_store.task_state(name, task.config) for name, task in tasks.items()
    }
    attempt = 1 + (state_store.status() or {"attempt": 0})["attempt"]

    def run_task(name: str) -> dict[str, Any]:
        ids = {
            "task_id": chain_id,
            "subtask_id": name,
            "execution_id": f"{chain_id}.{name}.{attempt}",
        }
        task_runner = replace(
            runner, time_limit=min(runner.time_limit, deadline - time.monotonic())
        )
        outcome = task_runner.run({**ids, "task_config": tasks[name].config})
        if outcome["status"] == "success":
            state_store.mark_finished(name, tasks[name].config, outcome["result"])
        details = {
            field: outcome[field]
            for field in ("result", "error", "error_type")
            if field in outcome
        }
        return {"status": outcome["status"].upper(), "executed": True, **details}

    def is_ready(name: str) -> bool:
        dependencies_met = all(
            states[dep]["status"] == "SUCCESS" for dep in tasks[name].needs
        )
        return dependencies_met and states[name]["status"] == "PENDING"

    def has_failure() -> bool:
        return any(state["status"] == "FAILURE" for state in states.values())

    for level in levels:
        if state_store.is_cancelled():
            return state_store.store("CANCELLED", attempt, states)
        if stop_on_error and has_failure():
            break
        if ready_tasks := list(filter(is_ready, level)):
            state_store.store(
                "RUNNING",
                attempt,
                states
                | dict.fromkeys(ready_tasks, {"status": "RUNNING", "executed": True}),
            )
            states |= map_concurrently(runner.spark, ready_tasks, run_task)
    return state_store.store("FAILURE" if has_failure() else "SUCCESS", attempt, states)


def chain_status(runner: RequestRunner, chain_id: str) -> dict[str, Any]:
    """Return a chain's persisted state in the same format as `run_chain`."""
    status = _ChainStateStore(runner, chain_id).status()
    if status is None:
        raise ValueError(f"there is no chain {chain_id!r}")
    return status


def cancel_chain(runner: RequestRunner, chain_id: str) -> None:
    """Permanently prevent a running chain, in this process or another, from scheduling further levels."""
    status = chain_status(runner, chain_id)["status"]
    if status != "RUNNING":
        raise ValueError(f"chain {chain_id!r} has already ended as {status}")
    _ChainStateStore(runner, chain_id).cancel()


def _parse_tasks(raw_tasks: object) -> dict[str, _Task]:
    if not isinstance(raw_tasks, list) or not raw_tasks:
        raise ValueError("a chain needs a list of one or more tasks")
    tasks = {}
    for task in (JobConfig(fields, "each task") for fields in raw_tasks):
        name = task.text(
            "task_id"
            if task.has("task_id") and not task.has("subtask_id")
            else "subtask_id"
        )
        dependencies = task.optional("depends_on", default=[])
        if name in tasks:
            raise ValueError(f"the subtask_id {name!r} is used twice")
        if not isinstance(dependencies, list) or not all(
            isinstance(dep, str) for dep in dependencies
        ):
            raise ValueError(f"depends_on of {name!r} must be a list of subtask ids")
        task_params = (
            JobConfig(task.mapping("task_params")) if task.has("task_params") else task
        )
        tasks[name] = _Task(dependencies, task_params.required("task_config"))
    return tasks


def _topological_levels(tasks: Mapping[str, _Task]) -> list[tuple[str, ...]]:
    unknown_deps = sorted(
        {dep for task in tasks.values() for dep in task.needs} - set(tasks)
    )
    if unknown_deps:
        raise ValueError(f"unknown dependencies: {unknown_deps}")
    sorter = TopologicalSorter({name: task.needs for name, task in tasks.items()})
    levels = []
    try:
        sorter.prepare()
    except CycleError as error:
        raise ValueError(f"the dependencies form a cycle: {error.args[1]}") from error
    while sorter.is_active():
        levels.append(sorter.get_ready())
        sorter.done(*levels[-1])
    return levels


class _ChainStateStore:
    """Persist a chain's state in write-once files that any process can read."""

    def __init__(self, runner: RequestRunner, chain_id: str):
        self._files = FileSystemClient(runner.spark)
        self._chain_id = chain_id
        self._folder = f"{runner.folder}/chains/{file_name_for(chain_id)}"

    def status(self) -> dict[str, Any] | None:
        versions = self._files.names(f"{self._folder}/status")
        return (
            self._files.read_json(f"{self._folder}/status/{versions[-1]}")
            if versions
            else None
        )

    def store(
        self, status: str, attempt: int, states: Mapping[str, dict[str, Any]]
    ) -> dict[str, Any]:
        statuses = [state["status"] for state in states.values()]
        snapshot = {
            "chain_id": self._chain_id,
            "status": status,
            "attempt": attempt,
            "total_tasks": len(states),
            "completed_tasks": statuses.count("SUCCESS"),
            "failed_tasks": statuses.count("FAILURE"),
            "progress": 100 * statuses.count("SUCCESS") / len(states),
            "tasks": dict(states),
        }
        version = len(self._files.names(f"{self._folder}/status"))
        self._files.write_json(f"{self._folder}/status/{version:08d}.json", snapshot)
        return snapshot

    def task_state(self, name: str, task_config: Mapping[str, Any]) -> dict[str, Any]:
        if not self._files.exists(self._finished_path(name)):
            return {"status": "PENDING", "executed": False}
        finished_task = self._files.read_json(self._finished_path(name))
        if finished_task["task_config"] != json_round_trip(task_config):
            raise ValueError(
                f"task {name!r} has already succeeded with other settings; use a new chain_id"
            )
        return {
            "status": "SUCCESS",
            "executed": False,
            "result": finished_task["result"],
        }

    def mark_finished(
        self, name: str, task_config: Mapping[str, Any], result: Mapping[str, Any]
    ) -> None:
        self._files.write_json(
            self._finished_path(name), {"task_config": task_config, "result": result}
        )

    def is_cancelled(self) -> bool:
        return self._files.exists(f"{self._folder}/cancelled")

    def cancel(self) -> None:
        if not self.is_cancelled():
            self._files.write_text(f"{self._folder}/cancelled", "")

    def _finished_path(self, name: str) -> str:
        return f"{self._folder}/finished/{file_name_for(name)}.json"
