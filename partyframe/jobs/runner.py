"""Entry point for JSON requests: runs the job and reports its outcome, whether it succeeds or fails.

A request contains `task_id`, `subtask_id`, `execution_id` and `task_config`. Under its folder, the
runner writes one result per request to `results`, and status messages for listeners to `events`.
"""

from __future__ import annotations

import json
import logging
import math
import socket
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from partyframe.jobs.catalog import run_job
from partyframe.jobs.config import JobConfig
from partyframe.monitoring.executions import PHASE_FIELDS, TOTAL_TIME_FIELD
from partyframe.plans.storage import get_checkpoint_dir
from partyframe.sources.delivery import commit_json
from partyframe.sources.files import FileSystemClient, file_name_for, to_json

REQUEST_IDS = ("task_id", "subtask_id", "execution_id")
MAX_RETRIES = 1

_log = logging.getLogger(__name__)


class SetupError(RuntimeError):
    """Raised when the cluster or its storage is not ready. Unlike job errors, this is retryable."""


def check_cluster(spark: SparkSession) -> None:
    """Check that the cluster can run a task."""
    spark.range(1, numPartitions=1).collect()


def check_storage(spark: SparkSession) -> None:
    """Check that the file system hosting the shared checkpoint directory is reachable."""
    FileSystemClient(spark).exists(get_checkpoint_dir(spark))


@dataclass(frozen=True)
class RequestRunner:
    """Runs requests on a single Spark session.

    Status messages go to the `publish` callback if provided, otherwise to the `events` directory.
    `time_limit` is the job timeout in seconds; by default there is no timeout.
    """

    spark: SparkSession
    folder: str
    time_limit: float = math.inf
    retry_delay: float = 60
    publish: Callable[[dict[str, Any]], None] | None = None
    cluster_check: Callable[[SparkSession], None] = check_cluster
    storage_check: Callable[[SparkSession], None] = check_storage

    def run(self, request: str | Mapping[str, Any]) -> dict[str, Any]:
        """Run a request (JSON string or mapping) and return its outcome. Job errors are reported, not raised."""
        execution = _Execution(self.publish or self._write_message)
        try:
            result = self._run_with_retries(execution, execution.accept(request))
        except Exception as error:
            _log.warning(
                "execution %s failed: %s", execution.ids["execution_id"], error
            )
            outcome = {"status": "failure", **_describe_error(error)}
            retries_exhausted = isinstance(error, SetupError)
            execution.report(
                "FAILURE",
                "task_failed_final",
                **_describe_error(error),
                retries_exhausted=retries_exhausted,
            )
            return self._record(execution, outcome)
        outcome = self._record(execution, {"status": "success", "result": result})
        metrics = outcome["performance_metrics"]
        details = {
            "result": result,
            "performance_metrics": metrics,
            "execution_time": metrics[TOTAL_TIME_FIELD],
        }
        execution.report("SUCCESS", "task_completed", progress=1.0, **details)
        return outcome

    def _run_with_retries(
        self, execution: _Execution, task_config: Mapping[str, Any]
    ) -> dict[str, Any]:
        while True:
            try:
                return self._attempt(execution, task_config)
            except Exception as error:
                stage = (
                    "task_timeout" if isinstance(error, TimeoutError) else "task_failed"
                )
                execution.report("FAILURE", stage, **_describe_error(error))
                if (
                    not isinstance(error, SetupError)
                    or execution.retries >= MAX_RETRIES
                ):
                    raise
                execution.report(
                    "RETRY",
                    "task_retrying",
                    retry_count=execution.retries,
                    **_describe_error(error),
                )
            execution.retries += 1
            time.sleep(self.retry_delay)

    def _attempt(
        self, execution: _Execution, task_config: Mapping[str, Any]
    ) -> dict[str, Any]:
        execution.report("RUNNING", "queue_task_started", retry_count=execution.retries)
        execution.report("RUNNING", "task_started", progress=0.0)
        with execution.phase("cluster", "cluster_init", 0.1), _as_setup_error():
            self.cluster_check(self.spark)
        execution.report("RUNNING", "cluster_initialized", progress=0.2)
        with execution.phase("device", "device_creation", 0.3), _as_setup_error():
            self.storage_check(self.spark)
        execution.report("RUNNING", "devices_initialized", progress=0.4)
        with execution.phase("algorithm", "task_execution", 0.5), _time_limit(
            self.spark, self.time_limit
        ):
            return run_job(self.spark, task_config)

    def _record(self, execution: _Execution, outcome: dict[str, Any]) -> dict[str, Any]:
        outcome |= {
            "performance_metrics": execution.metrics(),
            "task_metadata": execution.metadata(),
        }
        file_name = file_name_for(
            execution.ids["execution_id"] or f"unnamed-{uuid.uuid4().hex}"
        )
        commit_json(self.spark, f"{self.folder}/results/{file_name}.json", outcome)
        return outcome

    def _write_message(self, message: dict[str, Any]) -> None:
        event = message | {"channel": "file", "received_at": _now()}
        FileSystemClient(self.spark).write_text(
            f"{self.folder}/events/{uuid.uuid4().hex}.json", to_json(event) + "\n"
        )


def _now() -> str:
    return (
        datetime.now(timezone.utc)
        .replace(tzinfo=None)
        .isoformat(timespec="microseconds")
    )


@dataclass
class _Execution:
    """Tracks the state of a running request and publishes its status messages."""

    publish: Callable[[dict[str, Any]], None]
    ids: dict[str, str | None] = field(
        default_factory=lambda: dict.fromkeys(REQUEST_IDS)
    )
    task_type: str | None = None
    retries: int = 0
    phase_seconds: dict[str, float] = field(default_factory=dict)
    started_at: str = field(default_factory=_now)
    started: float = field(default_factory=time.monotonic)

    def accept(self, request: str | Mapping[str, Any]) -> Mapping[str, Any]:
        """Parse and validate the request, store its IDs and return its `task_config`."""
        try:
            fields = json.loads(request) if isinstance(request, str) else request
        except json.JSONDecodeError as error:
            raise ValueError(f"the request is not JSON: {error}") from error
        if not isinstance(fields, Mapping):
            raise ValueError("the request must be a JSON object")
        self.ids = {
            name: None if fields.get(name) is None else str(fields[name])
            for name in REQUEST_IDS
        }
        missing = [name for name in (*REQUEST_IDS, "task_config") if name not in fields]
        if missing:
            raise ValueError(f"missing field: {', '.join(missing)}")
        self.task_type = JobConfig(fields["task_config"]).text("task_type")
        return fields["task_config"]

    def report(self, status: str, stage: str, **details: Any) -> None:
        """Publish a status message on a best-effort basis. A publishing error must never fail the job."""
        try:
            payload = to_json(
                {"stage": stage, **self.ids, "task_type": self.task_type, **details}
            )
            worker_info = {
                "worker_container": socket.gethostname(),
                "task_name": __name__,
            }
            self.publish(
                {
                    **self.ids,
                    "status": status,
                    "sent_at": f"{_now()}Z",
                    "payload": payload,
                    **worker_info,
                }
            )
        except Exception:
            _log.warning(
                "stage %s of execution %s was not published",
                stage,
                self.ids["execution_id"],
                exc_info=True,
            )

    @contextmanager
    def phase(self, name: str, stage: str, progress: float) -> Iterator[None]:
        self.report("RUNNING", stage, progress=progress)
        start = time.monotonic()
        try:
            yield
        finally:
            self.phase_seconds[name] = time.monotonic() - start

    def metrics(self) -> dict[str, float | None]:
        elapsed = time.monotonic() - self.started
        metrics = {
            TOTAL_TIME_FIELD: round(elapsed, 2),
            "overhead_time": round(elapsed - sum(self.phase_seconds.values()), 2),
        }
        for phase, name in PHASE_FIELDS.items():
            seconds = self.phase_seconds.get(phase)
            metrics[name] = seconds and round(seconds, 2)
            metrics[name.replace("_time", "_percentage")] = (
                round(100 * seconds / elapsed, 1) if seconds else 0.0
            )
        return metrics

    def metadata(self) -> dict[str, Any]:
        timestamps = {"started_at": self.started_at, "completed_at": _now()}
        return {
            **self.ids,
            "task_type": self.task_type,
            "retry_count": self.retries,
            **timestamps,
        }


def _describe_error(error: Exception) -> dict[str, str]:
    return {"error": str(error), "error_type": type(error).__name__}


@contextmanager
def _as_setup_error() -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise SetupError(str(error)) from error


@contextmanager
def _time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel the block's Spark jobs after `seconds` and raise the resulting failure as a TimeoutError."""
    if seconds <= 0:
        raise TimeoutError("no time was left for the job")
    sc = spark.sparkContext
    job_tag = f"time-limit-{uuid.uuid4().hex}"
    stop_event = threading.Event()
    deadline = time.monotonic() + seconds

    def cancel_after_deadline() -> None:
        # The block may be between two jobs at the deadline, so cancelling once is not enough.
        while not stop_event.wait(
            min(max(deadline - time.monotonic(), 0.02), threading.TIMEOUT_MAX)
        ):
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_after_deadline, daemon=True).start()
    try:
        yield
    except Exception as error:
        if time.monotonic() < deadline:
            raise
        raise TimeoutError(f"the job ran for longer than {seconds} seconds") from error
    finally:
        stop_event.set()
        sc.removeJobTag(job_tag)
