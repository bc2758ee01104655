"""On-disk token ID storage, with each document compressed independently using a shared Zstandard dictionary.

A store is a directory containing:

- `dictionary.zstd`: trained on serialized token IDs so that short documents also compress well.
- `frames/*.zst`: one Zstandard frame per document, sorted by ascending `doc_id`. An entire file
  can be decompressed with `zstd -d -D dictionary.zstd`.
- `index/`: a Parquet table with each document's file, byte offset and length.
- `manifest.json`: the integer dtype, the SHA-256 hashes of the dictionary and tokenizer, and the
  starting token offset of each partition. It is written last and marks the store as complete.

Each task attempt writes its own file, and only files referenced by the committed index belong to
the store. A failed or retried task can leave an orphaned file, but cannot corrupt the store.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, substring, xxhash64

from partyframe.functions.columns import array_sql
from partyframe.llm.corpus import select_id_and_text, eager_shuffle_cleanup
from partyframe.llm.tasks import (
    to_binary_array,
    bytes_and_offsets,
    create_file,
    slice_batches,
    open_file,
    broadcast_model,
)
from partyframe.llm.token_ids import TokenIdEncoder
from partyframe.sources.files import FileSystemClient

_INDEX_SCHEMA = "doc_id long, part int, file string, offset long, length int, start_in_part long, n_tokens long"
_READ_COLUMNS = ["doc_id", "start", "n_tokens", "ids"]
_COMPRESSION_LEVEL = 3

# A dictionary only helps until a frame builds up its own history, so train it on document prefixes.
_SAMPLE_PREFIX_CHARS = 4096
_TOKENS_PER_BATCH = 1 << 20


class TokenStore:
    """Reader for a complete token store. Verifies the dictionary checksum on open."""

    def __init__(self, spark: SparkSession, path: str):
        fs = FileSystemClient(spark)
        self._spark, self.path = spark, fs.absolute(path)
        if not fs.exists(f"{path}/manifest.json"):
            raise ValueError(f"no complete token store at {path}")
        self.manifest = fs.read_json(f"{path}/manifest.json")
        self._dictionary = fs.read_bytes(f"{path}/dictionary.zstd")
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"the dictionary of {path} is not the one that its frames were written with"
            )

    def index(self) -> DataFrame:
        """Return the index of document locations. `start` is each document's global token offset."""
        start = expr(array_sql(self.manifest["part_starts"], "bigint"))[
            col("part")
        ] + col("start_in_part")
        return (
            self._spark.read.schema(_INDEX_SCHEMA)
            .parquet(f"{self.path}/index")
            .withColumn("start", start)
        )

    def read(
        self, index_df: DataFrame | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Read `doc_id`, `start`, `n_tokens` and `ids` for all documents, or only those in `index_df`.

        Only the requested frames are read. With `as_bytes`, IDs are returned as little-endian unsigned
        32-bit integers instead of an array. A corrupt frame fails its checksum and raises an error.
        """
        read_frames = partial(
            _read_frames, self.path, self._dictionary, self.manifest["dtype"], as_bytes
        )
        entries_df = (self.index() if index_df is None else index_df).select(
            "doc_id", "start", "n_tokens", "file", "offset", "length"
        )
        ids_type = "binary" if as_bytes else "array<int>"
        return entries_df.mapInArrow(
            read_frames, f"doc_id long, start long, n_tokens long, ids {ids_type}"
        )


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    dictionary_bytes: int = 112 << 10,
    dictionary_documents: int = 2000,
) -> TokenStore:
    """Tokenize each document in full using a `tokenizer.json`, append `end_id`, and write a new store.

    The dictionary is trained on at most `dictionary_documents` documents, sampled by ID hash. This
    only affects the size of the store. If there are too few samples, the dictionary is empty.

    Null or empty text produces only `end_id`. Null document IDs sort first. Rows with duplicate IDs
    each get an entry, ordered by text hash. An empty DataFrame produces an empty store.
    """
    spark = docs_df.sparkSession
    fs = FileSystemClient(spark)
    if fs.exists(path):
        raise ValueError(f"output exists already: {path}")
    path = fs.absolute(path)
    model_bytes = Path(tokenizer_path).read_bytes()
    texts_df = select_id_and_text(docs_df)
    encoder = broadcast_model(
        spark, partial(TokenIdEncoder, end_id=end_id), model_bytes
    )

    dictionary = _train_dictionary(
        texts_df, encoder, dictionary_bytes, dictionary_documents
    )
    with create_file(f"{path}/dictionary.zstd") as file:
        file.write(dictionary)

    sorted_df = texts_df.repartitionByRange(
        "doc_id", xxhash64("text")
    ).sortWithinPartitions("doc_id", xxhash64("text"))
    index_df = sorted_df.mapInArrow(
        partial(_write_frames, path, dictionary, encoder), _INDEX_SCHEMA
    )
    with eager_shuffle_cleanup(spark):
        index_df.write.parquet(f"{path}/index")

    # There is one `part` per shuffle partition.
    token_counts = dict(
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    manifest = {
        "dtype": TokenIdEncoder(model_bytes, end_id).dtype,
        "end_id": end_id,
        "n_tokens": sum(token_counts.values()),
        "tokenizer_sha256": hashlib.sha256(model_bytes).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "part_starts": list(
            accumulate(
                (
                    token_counts.get(part, 0)
                    for part in range(max(token_counts, default=0))
                ),
                initial=0,
            )
        ),
    }
    fs.write_json(f"{path}/manifest.json", manifest)
    return TokenStore(spark, path)


def _train_dictionary(
    texts_df: DataFrame,
    encoder: Callable[[], TokenIdEncoder],
    n_bytes: int,
    n_documents: int,
) -> bytes:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch({"ids": encoder().encode(batch["text"])})

    # Prefilter to about twice the sample size to keep the sort small.
    stride = max(1, texts_df.count() // (2 * n_documents))
    sampled_df = texts_df.filter(pmod(xxhash64("doc_id"), lit(stride)) == 0)
    prefixes_df = sampled_df.select(
        xxhash64("doc_id").alias("lot"),
        substring("text", 1, _SAMPLE_PREFIX_CHARS).alias("text"),
    )
    samples = (
        prefixes_df.orderBy("lot", "text")
        .limit(n_documents)
        .mapInArrow(encode_batches, "ids binary")
        .collect()
    )
    try:
        return zstandard.train_dictionary(
            n_bytes, [bytes(row.ids) for row in samples], k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_frames(
    path: str,
    dictionary: bytes,
    encoder: Callable[[], TokenIdEncoder],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, compression_dict, write_checksum=True
    )
    partition_id = TaskContext.get().partitionId()
    n_bytes = 0
    n_tokens = 0
    file_name = f"frames/{partition_id:07}-{uuid.uuid4().hex}.zst"
    with create_file(f"{path}/{file_name}") as file:
        for batch in slice_batches(batches, "text"):
            serialized = encoder().encode(batch["text"])
            frames = list(map(compressor.compress, serialized))
            file.write(b"".join(frames))
            byte_offsets = np.cumsum([n_bytes, *map(len, frames)])
            token_offsets = (
                n_tokens
                + np.cumsum([0, *map(len, serialized)])
                // np.dtype(encoder().dtype).itemsize
            )
            n_bytes, n_tokens = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id, np.int32),
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": byte_offsets[:-1],
                    "length": pa.array(np.diff(byte_offsets), pa.int32()),
                    "start_in_part": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )


def _read_frames(
    path: str,
    dictionary: bytes,
    dtype: str,
    as_bytes: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for batch in slice_batches(batches, "n_tokens", _TOKENS_PER_BATCH):
        serialized = []
        for file_name, entries in groupby(
            batch.select(["file", "offset", "length"]).to_pylist(), itemgetter("file")
        ):
            with open_file(f"{path}/{file_name}") as file:
                serialized += map(
                    decompressor.decompress, _fetch_frames(file, list(entries))
                )
        data, byte_offsets = bytes_and_offsets(pa.array(serialized, pa.binary()))
        ids = data.view(dtype).astype("<i4")
        token_offsets = byte_offsets // np.dtype(dtype).itemsize
        ids_column = (
            to_binary_array(ids, token_offsets)
            if as_bytes
            else pa.ListArray.from_arrays(token_offsets, ids)
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["start"], np.diff(token_offsets), ids_column],
            _READ_COLUMNS,
        )


def _fetch_frames(file: pa.NativeFile, entries: list[dict]) -> list[bytes]:
    """Fetch the frames for the given index entries, using a single range read if they are close together."""
    min_offset = min(entry["offset"] for entry in entries)
    span = max(entry["offset"] + entry["length"] for entry in entries) - min_offset
    if span > 2 * sum(entry["length"] for entry in entries):
        return [file.read_at(entry["length"], entry["offset"]) for entry in entries]
    data = file.read_at(span, min_offset)
    return [
        data[
            entry["offset"]
            - min_offset : entry["offset"]
            - min_offset
            + entry["length"]
        ]
        for entry in entries
    ]
