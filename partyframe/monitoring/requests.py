"""Audits of the JSON requests in the job table's `params` column. Duplicate JSON keys use the last value."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    exists,
    isnull,
    length,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    size,
    sort_array,
    when,
)

from partyframe.functions.json_text import (
    parse_tagged_array,
    parse_tagged_object,
    as_text,
    evaluate_once,
    with_json_members,
)

# Required fields of a stored request. The first missing field in this order is reported.
STORED_REQUEST_FIELDS = (
    "task_id",
    "subtask_id",
    "execution_id",
    "init_config",
    "device_config",
    "task_config",
)

_PER_PARTY_FIELDS = ("keys", "input_paths", "output_paths")


def audit_requests(jobs: DataFrame, task_types: Collection[str]) -> DataFrame:
    """Validate each execution's request, returning the first failed rule as `verdict` and any `missing_field`."""
    request = col("request")
    task_type = col("settings.task_type")
    missing_field = coalesce(
        *[
            when(~map_contains_key(request, name), name)
            for name in STORED_REQUEST_FIELDS
        ]
    )
    verdict = (
        when(request.isNull(), "unreadable")
        .when(missing_field.isNotNull(), "missing_field")
        .when(_is_blank(task_type), "no_task_type")
        .when(as_text(task_type).isin(*task_types), "ok")
        .otherwise("unknown_task_type")
    )
    return _parse_requests(jobs).select(
        "execution_id", verdict.alias("verdict"), missing_field.alias("missing_field")
    )


def audit_intersection_requests(jobs: DataFrame) -> DataFrame:
    """Validate intersection requests, returning the first failed rule as `verdict` and, if valid, `party_count`."""
    settings = col("settings")
    psi_requests = (
        _parse_requests(jobs)
        .filter(as_text(settings["task_type"]) == "psi")
        .select(
            "execution_id",
            reduce(
                or_, [~map_contains_key(settings, name) for name in _PER_PARTY_FIELDS]
            ).alias("lacks_field"),
            settings["receiver"].alias("receiver"),
            *[
                parse_tagged_object(settings[name]).alias(name)
                for name in _PER_PARTY_FIELDS
            ],
        )
    )
    parties = array(*[sort_array(map_keys(name)) for name in _PER_PARTY_FIELDS])
    receiver = col("receiver")
    receiver_is_party = coalesce(
        array_contains(map_keys("keys"), as_text(receiver)), lit(False)
    )

    def any_entry_is_empty(name: str, size_func: Callable[[Column], Column]) -> Column:
        return exists(
            map_values(name), lambda entry: coalesce(size_func(entry), lit(0)) == 0
        )

    verdict = (
        when(col("lacks_field"), "missing_field")
        .when(exists(parties, isnull), "not_object")
        .when(exists(parties, lambda names: size(names) == 0), "empty")
        .when(size(array_distinct(parties)) > 1, "party_mismatch")
        .when(~_is_blank(receiver) & ~receiver_is_party, "bad_receiver")
        .when(
            any_entry_is_empty(
                "keys", lambda entry: array_size(parse_tagged_array(entry))
            ),
            "bad_keys",
        )
        .when(
            any_entry_is_empty("input_paths", lambda entry: length(as_text(entry))),
            "bad_path",
        )
        .otherwise("ok")
    )
    audited = psi_requests.select("execution_id", verdict.alias("verdict"), "keys")
    return audited.selectExpr(
        "execution_id", "verdict", "if(verdict = 'ok', size(keys), null) as party_count"
    )


def _parse_requests(jobs: DataFrame) -> DataFrame:
    """Parse each job's `params` into a `request` map and its `task_config` into a `settings` map."""
    requests = with_json_members(
        jobs.select("execution_id", "params"), "params", "request"
    )
    return requests.withColumn(
        "settings", evaluate_once(parse_tagged_object(col("request.task_config")))
    )


def _is_blank(value: Column) -> Column:
    """Check whether a JSON field is missing, null or an empty string."""
    return value.isNull() | as_text(value).eqNullSafe("")
