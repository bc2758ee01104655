"""Queries that run each corpus operator on a full table with standard settings.

The data directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality) for a subset of the documents, and `pages` (page_id, url, html), each stored as
`<name>.parquet`. Queries that write files use a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    crc32,
    expr,
    length,
    lit,
    lpad,
    octet_length,
    size,
    substring,
    translate,
    when,
)

from partyframe.llm.corpus import materialize, text_or_empty
from partyframe.llm.crf import LinearChainCRF
from partyframe.llm.exact_dedup import exact_duplicates
from partyframe.llm.jaccard import similarity_components
from partyframe.llm.licenses import scan_licenses
from partyframe.llm.line_dedup import remove_repeated_chunks
from partyframe.llm.mixing import mix_sources
from partyframe.llm.pieces import encode_pieces
from partyframe.llm.quality import fit_line_model, score_quality
from partyframe.llm.segments import tokenizer_file
from partyframe.llm.sharding import shuffle_into_shards
from partyframe.llm.shingles import SimilarityParams
from partyframe.llm.token_store import write_token_store
from partyframe.llm.warc import assemble_captures, read_records, resolve_revisits
from partyframe.llm.warc_writer import write_archives
from partyframe.plans.storage import new_work_dir

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
N_SHARDS = 40

# Storage overhead per row, excluding the text.
ROW_OVERHEAD_BYTES = 16


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Train the content/boilerplate line classifier on the labeled documents in `data_dir`."""
    return fit_line_model(table(spark, data_dir), table(spark, data_dir, "labels"))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return their offsets, lengths and checksums."""
    path = new_work_dir(spark, "tokens")
    tokenizer = tokenizer_file(BYTE_LEVEL_TOKENIZER)
    documents = write_token_store(table(spark, data_dir), path, tokenizer, END_ID).read(
        as_bytes=True
    )
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen chunks of lines and return each document's cleaned text and removed spans."""
    cleaned = remove_repeated_chunks(table(spark, data_dir).select("doc_id", "text"))
    return cleaned.selectExpr(
        "*",
        "aggregate(removed, 0L, (total, span) -> total + span.n_lines) as n_lines_removed",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a uniform shuffle into shards of equally many rows."""
    return shuffle_into_shards(table(spark, data_dir), N_SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        # With this sharding strategy, a row's shard does not predict its assignment after a shard is added.
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical copy and the size of each document's exact-duplicate group."""
    return exact_duplicates(table(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(table(spark, data_dir))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarize each page's assembled capture."""
    path = new_work_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    # Compute sizes and digests on read to avoid shuffling payloads during capture assembly.
    records = read_records(spark, path).select(
        "record_id",
        expr("if(problem is null, record_type, raise_error(problem)) as record_type"),
        "concurrent_to",
        "refers_to",
        length("payload").cast("long").alias("n_bytes"),
        when(col("record_type") == "response", F.sha1("payload")).alias("sha1"),
        expr(
            "if(record_type = 'metadata', bigint(get_json_object(string(payload), '$.page_id')), null) as page_id"
        ),
    )
    captures = resolve_revisits(materialize(assemble_captures(materialize(records))))
    return captures.select(
        expr("metadata[0].page_id as page_id"),
        coalesce("original.response.n_bytes", "response.n_bytes").alias(
            "payload_bytes"
        ),
        _base32(coalesce("original.response.sha1", "response.sha1")).alias(
            "payload_digest"
        ),
        "response.record_type",
        expr("original.metadata[0].page_id as refers_to"),
        size("requests").alias("n_requests"),
    )


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to give the sources nearly equal weight, preserving its total size."""
    return mix_sources(table(spark, data_dir)).documents


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line labels and filter decision."""
    return score_quality(table(spark, data_dir), line_model(spark, data_dir))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_pieces(table(spark, data_dir), tokenizer_file(PIECE_MODEL))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return similarity_components(
        table(spark, data_dir), SimilarityParams(n_words=3, threshold=0.9)
    )


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 Base32. Every ten hex digits map to eight characters."""
    groups = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
