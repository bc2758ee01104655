"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import normpath
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from partyframe.session import is_single_machine, session_settings

_folder_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        current_dir = context.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or normpath(urlparse(configured_dir).path) not in current_dir
        ):
            context.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not is_single_machine(spark):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            context.setCheckpointDir(tempfile.mkdtemp(prefix="partyframe-"))
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with the values of `aggregates`, observed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_frame(
        frame.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return checkpointed_df, observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed from their lineage."""
    level = frame.storageLevel
    if level.useMemory or level.useDisk:
        yield frame
        return
    # Without this, a cached join keeps every shuffle partition, however small or skewed.
    with session_settings(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
