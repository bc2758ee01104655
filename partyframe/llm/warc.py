"""Read WARC archives and group their records into one row per capture."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partyframe.llm.corpus import pack_rows, materialize
from partyframe.llm.tasks import SLICE_BYTES, open_file
from partyframe.llm.warc_records import RECORD_SCHEMA, parse_records
from partyframe.llm.warc_writer import FILE_TABLE
from partyframe.plans.joins import dimension_join, lookup_join, measured
from partyframe.session import get_shuffle_partitions
from partyframe.sources.files import FileSystemClient

# Record types that hold captured content. Every other record in a transaction relates to one of these.
RESPONSE_TYPES = ("response", "revisit", "resource")

# A valid transaction has only a few records, but a faulty crawler can emit millions that reference one ID.
MAX_RELATED_RECORDS = 128

_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_BYTES = 500


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per record from a WARC file, or from all `.warc` and `.warc.gz` files under a directory.

    Each file is streamed by a single task. HTTP record blocks are split into `http_head` and `payload`
    with no further decoding. For other records, the entire block is the `payload`. A corrupt file yields
    the records before the corruption, followed by a row with only `file` and `problem` set.
    """
    fs = FileSystemClient(spark)
    if fs.exists(f"{path}/{FILE_TABLE}"):
        committed_df = spark.read.schema("file string").parquet(
            f"{path}/{FILE_TABLE}/*.parquet"
        )
        paths_df = committed_df.select(concat(lit(f"{fs.absolute(path)}/"), "file"))
    else:
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
        )
        paths_df = reader.load(path).select("path")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path in (
            file_path for batch in batches for file_path in batch[0].to_pylist()
        ):
            for records in _read_file_records(file_path):
                yield pa.RecordBatch.from_pylist(records, schema).set_column(
                    0, "file", pa.repeat(file_path, len(records))
                )

    return paths_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def assemble_captures(
    records_df: DataFrame, max_companions: int = MAX_RELATED_RECORDS
) -> DataFrame:
    """Return one row per capture with `capture_id`, `response`, and the `requests` and `metadata` arrays.

    Records are nested as full rows of `records_df`, which must have `record_id`, `record_type` and
    `concurrent_to`. Crawlers link records in either direction, so a request or metadata record is joined
    to the response it references or is referenced by, directly or through the request. Revisit and
    resource records count as responses. Records whose response is missing form a capture with a null
    response. Records are deduplicated, and those of other types or with a null ID are dropped.

    If more than `max_companions` records reference the same ID, they are split across additional rows of
    roughly that size. These overflow rows have no response and carry a salt in `part`, which is otherwise null.

    The input is scanned multiple times, so persist it first if it is expensive to compute.
    """
    is_response = col("record_type").isin(*RESPONSE_TYPES)
    filtered_df = records_df.where(
        is_response | col("record_type").isin("request", "metadata")
    ).dropna(subset="record_id")
    ref_ids = array_compact(coalesce("concurrent_to", array()))
    related_df = pack_rows(
        filtered_df.where(~is_response),
        named=get(ref_ids, 0),
        link=coalesce(get(ref_ids, 0), "record_id"),
    )
    salted_df = _salt_skewed_links(related_df, max_companions)

    # Resolve each ID by priority: the response with that ID, a response referencing it, then the ID its request references.
    candidates_df = (
        filtered_df.where(is_response)
        .select(
            col("record_id").alias("capture_id"),
            posexplode(array_prepend(ref_ids, col("record_id"))),
        )
        .selectExpr(
            "col as link", "least(pos, 1) as rank", "capture_id", "null as part"
        )
        .union(
            salted_df.where("row.record_type = 'request'").selectExpr(
                "row.record_id", "2", "named", "part"
            )
        )
    )
    capture_lookup_df = candidates_df.groupBy("link").agg(
        F.min(struct("rank", "capture_id", "part")).alias("owner")
    )
    resolved_df = lookup_join(
        salted_df, capture_lookup_df, ["link"], "left"
    ).selectExpr(
        "row",
        "coalesce(owner.capture_id, link) as capture_id",
        "coalesce(part, owner.part) as part",
    )

    def select_by_type(*record_types: str) -> Column:
        return when(col("row.record_type").isin(*record_types), col("row"))

    responses_df = pack_rows(
        filtered_df.where(is_response), capture_id=col("record_id"), part=lit(None)
    )
    captures_df = (
        responses_df.union(resolved_df)
        .groupBy("capture_id", "part")
        .agg(
            F.max(select_by_type(*RESPONSE_TYPES)).alias("response"),
            sort_array(collect_set(select_by_type("request"))).alias("requests"),
            sort_array(collect_set(select_by_type("metadata"))).alias("metadata"),
        )
    )
    return captures_df.select("capture_id", "response", "requests", "metadata", "part")


def resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Add an `original` column with the capture that holds each revisit's payload, or null if there is none."""
    originals_df = captures_df.where("response is not null").selectExpr(
        "capture_id as _link", "struct(*) as original"
    )
    is_revisit = (
        col("response.record_type").eqNullSafe("revisit")
        & col("response.refers_to").isNotNull()
    )
    revisits_df = captures_df.where(is_revisit).withColumn(
        "_link", col("response.refers_to")
    )
    resolved_df = lookup_join(revisits_df, originals_df, ["_link"], "left").drop(
        "_link"
    )
    return resolved_df.unionByName(
        captures_df.where(~is_revisit), allowMissingColumns=True
    )


def _salt_skewed_links(related_df: DataFrame, max_companions: int) -> DataFrame:
    """Add a `part` salt column for `link` keys with more than `max_companions` records. Other keys get null."""
    part_counts_df = related_df.groupBy("link").agg(
        ceil(count("*") / max_companions).alias("n_parts")
    )
    joined_df = dimension_join(
        related_df,
        measured(materialize(part_counts_df.where("n_parts > 1"))),
        ["link"],
        "left",
    )
    salt = expr(
        "if(n_parts > 1, xxhash64(link, pmod(xxhash64(row.record_id), n_parts)), null)"
    )
    return joined_df.withColumn("part", salt).drop("n_parts")


def _read_file_records(path: str) -> Iterator[list[dict]]:
    records, n_bytes = [], 0
    with open_file(path) as file:
        is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        reader = io.BufferedReader(file, SLICE_BYTES)
        try:
            for record in parse_records(
                gzip.GzipFile(fileobj=reader, mode="rb") if is_gzipped else reader
            ):
                records.append(record)
                n_bytes += len(record["payload"]) + _HEADER_BYTES
                if n_bytes >= 4 * SLICE_BYTES:
                    yield records
                    records, n_bytes = [], 0
        # Let storage errors propagate so that Spark retries the task.
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            records.append({"problem": str(error)})
    yield records
