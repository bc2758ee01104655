"""Arrow batch and file I/O helpers for Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession

# Keep slices small: intermediate arrays can take dozens of times the memory of the input text.
SLICE_BYTES = 1 << 20


def broadcast_model[T](
    spark: SparkSession, loader: Callable[[bytes], T], model_bytes: bytes
) -> Callable[[], T]:
    """Broadcast a serialized model and return a getter that lazily loads it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"model": model_bytes})

    def get_model() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = loader(cache["model"])
        return cache["built"]

    return get_model


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices of about `size`, measured on `column` as text bytes, list elements or a sum of integers."""
    for batch in filter(len, batches):
        sizes = batch[column]
        if not pa.types.is_integer(sizes.type):
            sizes = (
                pc.list_value_length(sizes)
                if pa.types.is_list(sizes.type)
                else pc.binary_length(sizes)
            )
        cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
        boundaries = np.flatnonzero(np.diff(cumulative_sizes // size)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values, and their start offsets plus the final end offset."""
    array = values.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by slicing `values` between consecutive `offsets`, given in elements rather than bytes."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with the index of each word's text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word).dictionary_encode(),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access, given its fully qualified Hadoop path."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    """Create a file and its parent directory, given its fully qualified Hadoop path."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
