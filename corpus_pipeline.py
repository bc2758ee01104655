"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py TABLES OUTPUT

`TABLES` is a directory containing `documents.parquet` and `labels.parquet`, and `TOKENIZER_DIR`
points to the SentencePiece model directory. Each stage's output is materialized in the shared
checkpoint directory, so executor loss never triggers recomputation of an earlier stage. All stages
except the last preserve their input columns. See each operator's documentation for how it handles
null, empty and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from partyframe.llm.corpus import (
    pack_rows,
    row_identity_hash,
    materialize,
    unpack_rows,
    word_count,
)
from partyframe.llm.exact_dedup import drop_exact_duplicates
from partyframe.llm.jaccard import drop_near_duplicates
from partyframe.llm.mixing import mix_sources
from partyframe.llm.pieces import encode_pieces
from partyframe.llm.quality import filter_quality_documents
from partyframe.llm.queries import PIECE_MODEL, line_model, table
from partyframe.llm.segments import tokenizer_file
from partyframe.session import build_session

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or mostly boilerplate."""
    _set_default_arrow_batch_size(spark)
    return filter_quality_documents(docs, line_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per cluster."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling, using the corpus size as the token budget.

    The output has one row for each time a document is sampled.
    """
    # Pack each row into a struct to preserve columns whose names collide with those used by mix_sources.
    packed_docs = pack_rows(docs, doc_id=row_identity_hash(docs), source=docs["source"])
    return unpack_rows(
        mix_sources(packed_docs, tokens=word_count("row.text")).documents
    )


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids and whether they decode back to the original text."""
    _set_default_arrow_batch_size(spark)
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since each task holds several copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_by_temperature),
    ("sentencepiece", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir` and return the tokenized output."""
    docs = table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
