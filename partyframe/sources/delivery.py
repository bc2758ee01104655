"""Commit a job's outputs together, and only if the job succeeds."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import ExitStack
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from partyframe.sources.files import StagedOutput, FileSystemClient

REPLACED_FOLDER = "_replaced"


class OutputCommitter:
    """Context manager that stages outputs and commits them if the block exits without an error.

    Existing outputs are replaced but never deleted: they are moved to a hidden sibling `_replaced`
    folder. On failure, previous outputs are preserved and the job's own outputs are discarded.
    """

    def __init__(self, spark: SparkSession, inputs: Iterable[str] = ()):
        self.spark = spark
        self.files = FileSystemClient(spark)
        self._inputs = [self.files.absolute(path) for path in inputs]
        self._drafts: list[StagedOutput] = []

    def draft(self, destination: str) -> str:
        """Register an output for `destination` and return its staging path."""
        staged = StagedOutput(self.files, destination)
        folder = f"{staged.destination}/"
        if any(
            path.startswith(folder) or staged.destination.startswith(f"{path}/")
            for path in self._inputs
        ):
            raise ValueError(f"output {destination} holds an input or lies inside one")
        other_folders = [f"{other.destination}/" for other in self._drafts]
        if any(
            folder.startswith(other) or other.startswith(folder)
            for other in other_folders
        ):
            raise ValueError(f"output {destination} overlaps with another output")
        self._drafts.append(staged)
        return staged.path

    def __enter__(self) -> OutputCommitter:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        with ExitStack() as rollback:
            for staged in self._drafts:
                rollback.callback(staged.discard)
            if error is None:
                for staged in self._drafts:
                    self._publish(staged, rollback)
                rollback.pop_all()

    def _publish(self, staged: StagedOutput, rollback: ExitStack) -> None:
        if self.files.exists(staged.destination):
            folder, _, name = staged.destination.rpartition("/")
            backup_path = f"{folder}/{REPLACED_FOLDER}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{name}"
            self.files.move(staged.destination, backup_path)
            rollback.callback(self.files.move, backup_path, staged.destination)
        staged.publish()
        rollback.callback(self.files.move, staged.destination, staged.path)


def commit_json(
    spark: SparkSession, path: str, document: object, inputs: Iterable[str] = ()
) -> None:
    """Write a JSON document, replacing any existing one."""
    with OutputCommitter(spark, inputs) as committer:
        committer.files.write_json(committer.draft(path), document)
