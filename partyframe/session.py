"""Utilities for creating, configuring and working with Spark sessions."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}

MAX_CONCURRENT_ACTIONS = 8


@dataclass
class _ConfOverride:
    """The original value of an overridden setting and a reference count of the contexts overriding it."""

    earlier: str | None
    blocks: int = 0


_overrides: WeakKeyDictionary[SparkSession, dict[str, _ConfOverride]] = (
    WeakKeyDictionary()
)
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The library also works with any externally created session."""
    builder = SparkSession.builder.appName("partyframe").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        is_single_machine(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings.

    Contexts may overlap across threads. The original value is restored when the last one exits.
    """
    with _overrides_lock:
        overrides = _overrides.setdefault(spark, {})
        for key, value in settings.items():
            overrides.setdefault(
                key, _ConfOverride(spark.conf.get(key, None))
            ).blocks += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                overrides[key].blocks -= 1
                if not overrides[key].blocks:
                    _restore_conf(spark, key, overrides.pop(key).earlier)


def _restore_conf(spark: SparkSession, key: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def case_sensitive_columns(
    spark: SparkSession, columns: Collection[str] | None = None
) -> AbstractContextManager[None]:
    """Return a context manager that enables case-sensitive column resolution.

    This is a no-op if `columns` is given and has no case-insensitive duplicates, such as `city_Rome` and `city_rome`.
    """
    if columns is not None and len({name.lower() for name in columns}) == len(columns):
        return nullcontext()
    return session_settings(spark, CASE_SENSITIVE_CONF)


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Clone `spark` and apply `settings`. The clone shares the SparkContext but has an isolated configuration."""
    # `newSession` would drop settings applied since startup, and not all of them can be reapplied.
    child = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        child.conf.set(key, value)
    return child


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. A failure is raised only after all actions have finished."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently[K, T](
    spark: SparkSession, keys: Iterable[K], action: Callable[[K], T]
) -> dict[K, T]:
    """Run `action` concurrently for each key, such as each party, and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, [partial(action, key) for key in keys]))
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
