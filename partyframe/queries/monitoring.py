"""Batch monitoring reports on the job service's status events, stored requests and task chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partyframe.jobs.catalog import JOBS
from partyframe.monitoring import chains, events, executions, requests
from partyframe.queries.dataset import Dataset


def status_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status events that the listener received on only one channel."""
    return events.find_single_channel_events(_valid_events(Dataset(spark, data_dir)))


def status_lost_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages by finding expected stages missing from the events of successful executions."""
    return events.find_missing_stages(_valid_events(Dataset(spark, data_dir)))


def retry_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retry and failure counts and the latest error for each task that was retried or failed."""
    return events.retries_and_failures(_valid_events(Dataset(spark, data_dir)))


def job_status_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find executions whose status in the job table does not match their latest status event."""
    data = Dataset(spark, data_dir)
    return executions.find_status_mismatches(
        data.table("job_runs"), _valid_events(data)
    )


def phase_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each job's run time into cluster setup, device setup, algorithm execution and overhead."""
    return executions.phase_durations(Dataset(spark, data_dir).table("job_runs"))


def job_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored request is a valid JSON object with all required fields and a known task type."""
    return requests.audit_requests(
        Dataset(spark, data_dir).table("job_runs"), list(JOBS)
    )


def psi_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored intersection request for consistent parties, keys, paths and receiver."""
    return requests.audit_intersection_requests(
        Dataset(spark, data_dir).table("job_runs")
    )


def chain_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and running chain counts, the success rate and the mean run time."""
    return chains.summarize_chains(Dataset(spark, data_dir).table("task_chains"))


def chain_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of task counts per chain."""
    data = Dataset(spark, data_dir)
    return chains.size_distribution(
        data.table("task_chains"), data.table("chain_tasks")
    )


def chain_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed tasks and affected chains by error type and message."""
    return chains.failure_reasons(Dataset(spark, data_dir).table("chain_tasks"))


def chain_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each chain's dependency graph and determine the chain type."""
    data = Dataset(spark, data_dir)
    return chains.validate_chains(data.table("task_chains"), data.table("chain_tasks"))


def chain_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's dependency edges with their state: met, open, failed or unknown."""
    return chains.dependency_edges(Dataset(spark, data_dir).table("chain_tasks"))


def chain_task_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each chain's tasks into topological levels, within which tasks can run in parallel."""
    return chains.task_levels(Dataset(spark, data_dir).table("chain_tasks"))


def chain_blocked_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pending task as ready, waiting, or blocked by an upstream failure."""
    return chains.pending_tasks(Dataset(spark, data_dir).table("chain_tasks"))


def _valid_events(data: Dataset) -> DataFrame:
    return events.valid_events(data.table("status_events"))
