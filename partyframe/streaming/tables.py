"""Parquet tables with exactly-once writes from `foreachBatch`.

Each batch is committed by renaming it into a subdirectory named after its id. If Spark replays a
batch after a crash, the existing directory makes the write a no-op, and `read(before=batch_id)` returns
the same state as on the first attempt, regardless of which of the job's tables were already written.

Tables that a job reads back are periodically compacted into snapshots, which are hash-partitioned
into buckets by key. A batch reads only the buckets for its own keys, and a snapshot rewrites only
the changed buckets and references earlier snapshots for the rest.

Data not needed by the last two snapshots is never read again. A running job deletes only the obsolete
data it wrote itself. Obsolete data from earlier runs is left in place and can be removed manually.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from partyframe.functions.columns import to_columns
from partyframe.plans.joins import first_row_per_key, measured
from partyframe.session import local_frame
from partyframe.sources.files import StagedOutput, FileSystemClient

BATCHES_PER_SNAPSHOT = 32
ROWS_PER_BUCKET = 250_000

_BATCH = "batch_id"
_SNAPSHOT = "snapshot_id"
_BUCKET = "key_bucket"
_NO_BATCH_ID = -1
_MANIFEST_FILE = "_layout.json"


class _SnapshotManifest(NamedTuple):
    """The id of the snapshot storing each bucket (None if empty) and an upper bound on the total row count."""

    holders: list[int | None]
    n_rows: int

    def parts(self, buckets: Collection[int] | None = None) -> set[tuple[int, int]]:
        """Return (snapshot id, bucket) pairs for non-empty buckets, optionally restricted to `buckets`."""
        selected = range(len(self.holders)) if buckets is None else buckets
        return {
            (self.holders[bucket], bucket)
            for bucket in selected
            if self.holders[bucket] is not None
        }


class _BatchStore:
    """Storage for batches and snapshots under `path`, using the schema of `template_df`."""

    def __init__(self, path: str, template_df: DataFrame, keys: Sequence[str] = ()):
        self._spark = template_df.sparkSession
        self._files = FileSystemClient(template_df.sparkSession)
        self._schema = template_df.schema.toNullable()
        self._folders = {_BATCH: path, _SNAPSHOT: f"{path}/_snapshots"}
        self._keys = list(keys)
        self._own: dict[str, dict[int, StagedOutput]] = {_BATCH: {}, _SNAPSHOT: {}}

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self._folders[kind]}/{kind}={batch_id}"

    def _numbers(self, folder: str, kind: str) -> list[int]:
        names = self._files.names(folder)
        return sorted(
            int(name.removeprefix(f"{kind}="))
            for name in names
            if name.startswith(f"{kind}=")
        )

    def _state(self, before: int | None) -> tuple[_SnapshotManifest, range]:
        """Return the latest snapshot's manifest and the batch ids after it. Batch ids are contiguous."""
        snapshot_ids = self._numbers(self._folders[_SNAPSHOT], _SNAPSHOT)
        if before is None:
            before = (
                max(
                    [*snapshot_ids, *self._numbers(self._folders[_BATCH], _BATCH)],
                    default=_NO_BATCH_ID,
                )
                + 1
            )
        latest_id = max(
            (snapshot_id for snapshot_id in snapshot_ids if snapshot_id < before),
            default=None,
        )
        if latest_id is None:
            return _SnapshotManifest([], 0), range(before)
        manifest = self._files.read_json(
            f"{self._path(_SNAPSHOT, latest_id)}/{_MANIFEST_FILE}"
        )
        return _SnapshotManifest(**manifest), range(latest_id + 1, before)

    def _scan(self, kind: str, paths: Sequence[str]) -> DataFrame:
        """Read the given partition directories, exposing the batch or snapshot id as `batch_id`."""
        if not paths:
            return local_frame(self._spark, [], self._schema).withColumn(
                _BATCH, lit(None)
            )
        df = (
            self._spark.read.schema(self._schema)
            .option("basePath", self._folders[kind])
            .parquet(*paths)
        )
        return df.drop(_BUCKET).withColumnRenamed(kind, _BATCH)

    def _recent(self, batches: range) -> DataFrame:
        return self._scan(
            _BATCH, [self._path(_BATCH, batch_id) for batch_id in batches]
        )

    def _folded(
        self, manifest: _SnapshotManifest, buckets: Collection[int] | None = None
    ) -> DataFrame:
        paths = [
            f"{self._path(_SNAPSHOT, snapshot_id)}/{_BUCKET}={bucket}"
            for snapshot_id, bucket in manifest.parts(buckets)
        ]
        return self._scan(_SNAPSHOT, sorted(paths))

    def _bucket(self, n_buckets: int) -> Column:
        # Cast to the table schema: equal keys only have the same hash if their types match.
        keys = [
            key.try_cast(self._schema[name].dataType)
            for name, key in zip(self._keys, to_columns(self._keys))
        ]
        return pmod(xxhash64(lit(0), *keys), lit(n_buckets))

    def _buckets_of(
        self, df: DataFrame, manifest: _SnapshotManifest
    ) -> Collection[int]:
        if len(manifest.holders) < 2:
            return range(len(manifest.holders))
        return {
            bucket
            for (bucket,) in df.select(self._bucket(len(manifest.holders)))
            .distinct()
            .collect()
        }

    def _write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self._files.exists(self._path(_BATCH, batch_id)):
            # A replayed batch must still be evaluated, or a stateful stream would not commit its state.
            rows.write.format("noop").mode("append").save()
        else:
            self._publish(_BATCH, batch_id, rows.to(self._schema).write.parquet)

    def _write_snapshot(
        self, rows: DataFrame, batch_id: int, base_manifest: _SnapshotManifest
    ) -> None:
        """Write a snapshot of the buckets in `rows`. `base_manifest` locates the remaining buckets."""
        bucketed_df = rows.to(self._schema).withColumn(
            _BUCKET, self._bucket(len(base_manifest.holders))
        )

        def write(path: str) -> None:
            output_df = (
                bucketed_df.hint("rebalance", _BUCKET)
                if len(base_manifest.holders) > 1
                else bucketed_df
            )
            output_df.write.partitionBy(_BUCKET).parquet(path)
            written_buckets = set(self._numbers(path, _BUCKET))
            snapshot_ids = [
                batch_id if bucket in written_buckets else snapshot_id
                for bucket, snapshot_id in enumerate(base_manifest.holders)
            ]
            self._files.write_json(
                f"{path}/{_MANIFEST_FILE}",
                base_manifest._replace(holders=snapshot_ids)._asdict(),
            )

        self._publish(_SNAPSHOT, batch_id, write)

    def _write_all_buckets(self, rows: DataFrame, batch_id: int) -> None:
        n_rows = rows.count()
        self._write_snapshot(
            rows,
            batch_id,
            _SnapshotManifest(
                [None] * max(1, math.ceil(n_rows / ROWS_PER_BUCKET)), n_rows
            ),
        )

    def _publish(self, kind: str, batch_id: int, write: Callable[[str], None]) -> None:
        staged = StagedOutput(self._files, self._path(kind, batch_id))
        try:
            write(staged.path)
            staged.publish()
            self._own[kind][batch_id] = staged
        finally:
            staged.discard()

    def _fold(
        self, batch_id: int, merge_versions: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact recent batches into a snapshot once `BATCHES_PER_SNAPSHOT` have accumulated."""
        manifest, batches = self._state(batch_id + 1)
        if len(batches) < BATCHES_PER_SNAPSHOT:
            return
        recent_df = self._recent(batches)
        n_rows = manifest.n_rows + recent_df.count()
        if n_rows >= 2 * ROWS_PER_BUCKET * len(manifest.holders):
            # The rows added have reached the buckets' target capacity, which amortizes the cost of rebucketing.
            self._write_all_buckets(
                merge_versions(recent_df.union(self._folded(manifest))), batch_id
            )
        else:
            changed_buckets = self._buckets_of(recent_df, manifest)
            retained_ids = [
                None if bucket in changed_buckets else snapshot_id
                for bucket, snapshot_id in enumerate(manifest.holders)
            ]
            versions_df = recent_df.union(self._folded(manifest, changed_buckets))
            self._write_snapshot(
                merge_versions(versions_df),
                batch_id,
                _SnapshotManifest(retained_ids, n_rows),
            )
        self._expire(
            batches.start, manifest.parts() | self._state(batch_id + 1)[0].parts()
        )

    def _expire(
        self, first_batch_id: int, live_partitions: set[tuple[int, int]]
    ) -> None:
        """Delete this instance's output before `first_batch_id`, except the preceding snapshot and `live_partitions`."""
        batches = self._own[_BATCH]
        snapshots = self._own[_SNAPSHOT]
        for batch_id in [batch_id for batch_id in batches if batch_id < first_batch_id]:
            batches.pop(batch_id).retract()
        for snapshot_id in [
            snapshot_id for snapshot_id in snapshots if snapshot_id < first_batch_id - 1
        ]:
            buckets = self._numbers(self._path(_SNAPSHOT, snapshot_id), _BUCKET)
            superseded = [
                bucket
                for bucket in buckets
                if (snapshot_id, bucket) not in live_partitions
            ]
            if superseded == buckets:
                snapshots.pop(snapshot_id).retract()
            else:
                for bucket in superseded:
                    snapshots[snapshot_id].retract(f"{_BUCKET}={bucket}")


class AppendTable(_BatchStore):
    """An append-only table. `keys` is only required for compaction."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._write_batch(rows, batch_id)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows, or those written prior to batch `before`. Prunes buckets that match no key in `near`."""
        manifest, batches = self._state(before)
        buckets = None if near is None else self._buckets_of(near, manifest)
        recent_df = self._recent(batches)
        return (
            recent_df.union(self._folded(manifest, buckets))
            if manifest.parts(buckets)
            else recent_df
        ).drop(_BATCH)

    def fold(
        self,
        batch_id: int,
        retention_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact into a snapshot if one is due. `retention_filter` may drop rows that are no longer needed."""
        self._fold(
            batch_id, lambda versions_df: retention_filter(versions_df.drop(_BATCH))
        )


class KeyedTable(_BatchStore):
    """A table with one row per key and last-write-wins upserts. Each batch writes only its changes."""

    def start_from(self, rows: DataFrame) -> None:
        """Write the initial snapshot, unless a snapshot already exists."""
        if not self._numbers(self._folders[_SNAPSHOT], _SNAPSHOT):
            self._write_all_buckets(rows, _NO_BATCH_ID)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. `rows` must contain at most one row per key."""
        self._write_batch(rows, batch_id)
        self._fold(batch_id, self._last_written)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state prior to batch `before`."""
        manifest, batches = self._state(before)
        changes_df = self._last_written(self._recent(batches), len(batches))
        if not manifest.parts():
            return changes_df
        snapshot_df = self._folded(manifest).drop(_BATCH)
        join_condition = [
            snapshot_df[key].eqNullSafe(changes_df[key]) for key in self._keys
        ]
        return (
            snapshot_df.join(changes_df, join_condition, "left_anti").union(changes_df)
            if batches
            else snapshot_df
        )

    def joined_with(
        self, updates_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Join `read(before)` to a DataFrame with one row per key, such as a single batch's updates.

        Only the buckets for its keys are read. They are not shuffled if `updates_df` is small enough to broadcast.
        """
        (manifest, batches), updates = self._state(before), measured(updates_df)
        versions_df = self._recent(batches).union(
            self._folded(manifest, self._buckets_of(updates.frame, manifest))
        )
        return self._last_written(
            versions_df.join(updates.as_join_side(), self._keys),
            len(batches) + bool(manifest.parts()),
        )

    def _last_written(self, versions_df: DataFrame, n_versions: int = 2) -> DataFrame:
        if n_versions > 1:
            versions_df = first_row_per_key(versions_df, self._keys, [desc(_BATCH)])
        return versions_df.drop(_BATCH)
