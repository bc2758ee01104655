"""Write web pages to WARC archives, deduplicating payloads with revisit records.

Each task attempt writes its own file, and the `_files` table in the output directory lists the files
from attempts that Spark committed. A failed or retried task can leave an orphaned file, but no page
is read twice.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2, struct, when

from partyframe.llm.corpus import (
    eager_shuffle_cleanup,
    text_or_empty,
    with_group_aggregates,
)
from partyframe.llm.tasks import create_file, slice_batches
from partyframe.llm.warc_records import build_gzip_record
from partyframe.plans.storage import checkpoint_frame
from partyframe.sources.files import FileSystemClient

FILE_TABLE = "_files"
UNKNOWN_URI = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NOT_IN_URI = re.compile(r"[^\x21-\x7e]+")
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    gzip_level: int = 1,
) -> None:
    """Write a new directory of `.warc.gz` files with one transaction per (`page_id`, `url`, `html`) row.

    A transaction consists of a request, a response or revisit, and a metadata record containing the
    page ID and original URL as JSON. Among pages with identical payloads of at least `min_revisit_bytes`,
    the one with the lowest ID is written as the response and the rest as revisits.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. A null URL is written as
    `UNKNOWN_URI`. Null IDs sort first, and a duplicate row becomes a revisit of its first occurrence. An
    empty DataFrame produces a directory with no archives. `captured_at` defaults to the current time.
    """
    spark = pages_df.sparkSession
    fs = FileSystemClient(spark)
    if fs.exists(path):
        raise ValueError(f"output exists already: {path}")
    payload = text_or_empty("html").cast("binary")
    # The archives use SHA-1 payload digests, but SHA-1 is not collision-resistant enough for deduplication.
    page_key = struct(
        col("page_id").cast("long").alias("page_id"),
        sha2(payload, 256).alias("content"),
    ).alias("page")
    keyed_df = pages_df.select(
        page_key, col("url").cast("string"), payload.alias("payload")
    )

    digests_df = checkpoint_frame(
        keyed_df.filter(length("payload") >= min_revisit_bytes).select(
            "page", "page.content"
        )
    )
    grouped_df = with_group_aggregates(
        digests_df,
        ["content"],
        "page",
        first=(F.min, col("page")),
        copies=(F.sum, lit(1)),
    )
    duplicates_df = (
        grouped_df.filter("copies > 1")
        .selectExpr("page", "page = first as is_first")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("page").orderBy("url"))
    transactions_df = keyed_df.join(duplicates_df, "page", "left").select(
        "page.page_id",
        "url",
        "payload",
        when(col("is_first").isNotNull(), col("page.content")).alias("shared_content"),
        (col("is_first").isNotNull() & ~(col("is_first") & (row_number == 1))).alias(
            "is_revisit"
        ),
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    writer = _ArchiveWriter(fs.absolute(path), uuid.uuid4(), date, gzip_level)
    with eager_shuffle_cleanup(spark):
        transactions_df.mapInArrow(
            writer.write_file, "file string, n_pages long"
        ).write.parquet(f"{path}/{FILE_TABLE}")


def _record_id(record_uuid: uuid.UUID | None = None) -> str:
    return f"<urn:uuid:{record_uuid or uuid.uuid4()}>"


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    namespace: uuid.UUID
    date: str
    gzip_level: int

    def write_file(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "payload")
        if (first_batch := next(slices, None)) is None:
            return
        file_name = f"{TaskContext.get().partitionId():07}-{uuid.uuid4().hex}.warc.gz"
        n_pages = 0
        with create_file(f"{self.folder}/{file_name}") as file:
            warcinfo = b"software: partyframe\r\nformat: WARC File Format 1.1\r\n"
            file.write(
                self._record(
                    "warcinfo",
                    "application/warc-fields",
                    {"WARC-Filename": file_name},
                    warcinfo,
                )
            )
            for batch in chain([first_batch], slices):
                pages = zip(*[column.to_pylist() for column in batch.columns])
                file.write(
                    b"".join(
                        record for page in pages for record in self._transaction(*page)
                    )
                )
                n_pages += len(batch)
        yield pa.record_batch({"file": [file_name], "n_pages": [n_pages]})

    def _transaction(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        duplicate_hash: str | None,
        is_revisit: bool,
    ) -> Iterator[bytes]:
        uri = _NOT_IN_URI.sub(lambda match: quote(match[0]), url or UNKNOWN_URI)
        # The original response of a duplicated payload gets a deterministic ID that any task can derive.
        original_id = _record_id(
            uuid.uuid5(self.namespace, duplicate_hash) if duplicate_hash else None
        )
        response_headers = {
            "WARC-Record-ID": _record_id() if is_revisit else original_id,
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": "sha1:"
            + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        }
        related_headers = {
            "WARC-Target-URI": uri,
            "WARC-Concurrent-To": response_headers["WARC-Record-ID"],
        }
        host, target = _HOST_AND_PATH.match(uri).groups("")
        request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n"
        http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"

        yield self._record(
            "request",
            "application/http;msgtype=request",
            related_headers,
            request.encode(),
        )
        if is_revisit:
            response_headers |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": original_id,
                "WARC-Truncated": "length",
            }
            yield self._record(
                "revisit",
                "application/http;msgtype=response",
                response_headers,
                http_head.encode(),
            )
        else:
            yield self._record(
                "response",
                "application/http;msgtype=response",
                response_headers,
                http_head.encode() + payload,
            )
        metadata = json.dumps({"page_id": page_id, "url": url})
        yield self._record(
            "metadata", "application/json", related_headers, metadata.encode()
        )

    def _record(
        self, record_type: str, content_type: str, headers: dict[str, str], block: bytes
    ) -> bytes:
        record_id = headers.get("WARC-Record-ID") or _record_id()
        required_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
        }
        return build_gzip_record(
            required_headers | headers | {"Content-Type": content_type},
            block,
            self.gzip_level,
        )
