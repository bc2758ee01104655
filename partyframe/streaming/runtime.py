"""Read file sources as streams and run streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from partyframe.session import session_settings
from partyframe.sources.files import FileSystemClient
from partyframe.streaming.tables import AppendTable, KeyedTable

MAX_BYTES_PER_BATCH = 64 << 30

_UNLIMITED_FILE_AGE = f"{1000 * 365}d"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder or a single file as a stream, splitting any backlog into bounded micro-batches.

    New files are read regardless of age, since backfill files keep their modification times when moved in.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    fs_client = FileSystemClient(spark)
    if not fs_client.exists(path):
        raise ValueError(f"input does not exist: {path}")
    if not fs_client.is_folder(path):
        # The file source only accepts folders and globs, so use a glob that matches just this file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit)
        .load(path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its `foreachBatch` handler and its output tables.

    The tables and the checkpoint share one `folder` and are only valid together.
    """

    stream: DataFrame
    folder: str
    on_batch: Callable[[DataFrame, int], None]
    tables: Mapping[str, AppendTable | KeyedTable]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if no interval is given."""
        spark = self.stream.sparkSession
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.on_batch
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # Late events are never dropped, so state only grows. Default to RocksDB to keep it on disk.
        configured_provider = spark.conf.get(
            f"{_STATE_STORE_PREFIX}.providerClass", None
        )
        with session_settings(
            spark, {} if configured_provider else _ROCKSDB_STATE_STORE_CONF
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> Self:
        """Process all available data, then stop."""
        self.start().awaitTermination()
        return self

    def read(self, table: str) -> DataFrame:
        """Return the current contents of one of the job's tables."""
        return self.tables[table].read()
