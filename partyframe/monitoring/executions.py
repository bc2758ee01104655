"""Updates and reports for the job table (one row per execution), and reconciliation with status events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from partyframe.functions.json_text import with_json_object
from partyframe.functions.numbers import round_half_even
from partyframe.monitoring.events import microseconds_between, event_ordering_key

# Maximum run time. An execution that is inactive for longer than this can no longer be running.
HARD_TIME_LIMIT_SECONDS = 3900

# The fields of `performance_metrics` that hold the seconds spent in each phase.
PHASE_FIELDS = {
    "cluster": "cluster_init_time",
    "device": "device_init_time",
    "algorithm": "algorithm_exec_time",
}
TOTAL_TIME_FIELD = "total_execution_time"


def with_tracking_columns(jobs: DataFrame) -> DataFrame:
    """Prepare rows with `status` and `updated_at` for incremental updates from events.

    `given_at` preserves the initial `updated_at`. Events sent up to that time are treated as already applied.
    """
    return jobs.withColumn("given_at", col("updated_at"))


def latest_status_updates(events: DataFrame, with_results: bool = False) -> DataFrame:
    """Return each execution's `latest` event and, optionally, its most recent `success` with the payload."""
    aggregations = [F.max(event_ordering_key()).alias("latest")]
    if with_results:
        aggregations.append(
            expr(
                "max(if(status = 'SUCCESS', struct(event_time, payload), null)) as success"
            )
        )
    return events.groupBy("execution_id").agg(*aggregations)


def status_changes(joined: DataFrame) -> DataFrame:
    """Apply status updates and return only the changed rows, with their `previous_status`.

    The input is the output of `with_tracking_columns` joined to `latest_status_updates`. If results are
    included, `result_json` and `result_at` track the payload and event time of the latest success.
    Updates are idempotent and independent of event order.
    """

    def should_apply(event_column: str, stored: Column) -> Column:
        is_after_baseline = col("given_at").isNull() | (
            col(f"{event_column}.event_time") > col("given_at")
        )
        return is_after_baseline & (col(event_column) > stored)

    def update_when(condition: Column, **sources: str) -> dict[str, Column]:
        return {
            name: when(condition, col(source)).otherwise(col(name))
            for name, source in sources.items()
        }

    has_changes = should_apply("latest", event_ordering_key("updated_at"))
    updates = update_when(
        has_changes, status="latest.status", updated_at="latest.event_time"
    )
    if "success" in joined.columns:
        has_new_result = should_apply(
            "success", expr("struct(result_at as event_time, result_json as payload)")
        )
        updates |= update_when(
            has_new_result,
            result_json="success.payload",
            result_at="success.event_time",
        )
        has_changes |= has_new_result
    return (
        joined.filter(has_changes)
        .withColumns({**updates, "previous_status": col("status")})
        .drop("latest", "success")
    )


def find_status_mismatches(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Return executions whose stored status differs from their latest event, and which side is stale."""
    latest = events.groupBy("execution_id").agg(
        F.max(event_ordering_key()).alias("latest")
    )
    joined = latest.join(
        jobs.select("execution_id", "status", "updated_at"), "execution_id", "left"
    )
    return joined.filter("status is distinct from latest.status").selectExpr(
        "execution_id",
        "status as stored_status",
        "latest.status as event_status",
        "latest.event_time",
        """case when status is null then 'unknown_execution'
                when latest.event_time <= updated_at then 'events_behind' else 'table_behind' end as finding""",
    )


def latest_activity(parsed: DataFrame) -> DataFrame:
    """Return each execution's `latest` valid event, if any, and the latest arrival time across all its messages."""
    return parsed.groupBy("execution_id").agg(
        F.max(when(isnull("problem"), event_ordering_key())).alias("latest"),
        F.max("received_at").alias("received_at"),
    )


def overdue_executions(
    activity: DataFrame, jobs: DataFrame, limit_seconds: int = HARD_TIME_LIMIT_SECONDS
) -> DataFrame:
    """Return unfinished executions from `latest_activity` that have been inactive for longer than the limit.

    Inactivity is measured up to the latest arrival of any message, so listener lag causes no false alerts.
    """
    reference_time = activity.select(F.max("received_at")).scalar()
    running = activity.filter("latest.status in ('RUNNING', 'RETRY')").select(
        "execution_id",
        col("latest.status").alias("last_status"),
        col("latest.event_time").alias("last_event_time"),
        (microseconds_between("latest.event_time", reference_time) / 1e6).alias(
            "silent_seconds"
        ),
    )
    finished = jobs.filter("status in ('SUCCESS', 'FAILURE')")
    return running.filter(col("silent_seconds") > limit_seconds).join(
        finished, "execution_id", "left_anti"
    )


def phase_durations(jobs: DataFrame) -> DataFrame:
    """Return the seconds and percentage of run time per phase, plus overhead, for each job with metrics."""
    fields = {"total": TOTAL_TIME_FIELD, **PHASE_FIELDS}
    parsed = with_json_object(
        jobs, "performance_metrics", "metrics", dict.fromkeys(fields.values(), "double")
    )
    total = col(f"metrics.{TOTAL_TIME_FIELD}")
    phases = {
        phase: coalesce(f"metrics.{field}", lit(0.0))
        for phase, field in PHASE_FIELDS.items()
    }
    overhead = total - phases["cluster"] - phases["device"] - phases["algorithm"]
    percentages = {
        phase: when(total > 0, round_half_even(100 * time / total, 1))
        for phase, time in phases.items()
    }
    return parsed.filter(total.isNotNull()).select(
        "execution_id",
        "task_type",
        round_half_even(total, 2).alias("total_seconds"),
        *[
            when(time != 0, round_half_even(time, 2)).alias(f"{phase}_seconds")
            for phase, time in phases.items()
        ],
        round_half_even(overhead, 2).alias("overhead_seconds"),
        *[
            percentage.alias(f"{phase}_percent")
            for phase, percentage in percentages.items()
        ],
    )
