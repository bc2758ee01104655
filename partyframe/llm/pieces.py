"""SentencePiece encoding and decoding of a corpus, without a shuffle. See `piece_transducer` for the algorithm."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from partyframe.llm.corpus import select_id_and_text
from partyframe.llm.piece_model import read_piece_model
from partyframe.llm.piece_transducer import PieceTransducer
from partyframe.llm.tasks import slice_batches, broadcast_model


def encode_pieces(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Tokenise each row's full text, returning `doc_id`, the piece `ids`, `n_tokens` and `round_trips`.

    `round_trips` indicates whether decoding the IDs reproduces the text. It is false only when the
    model is lossy: the text contains the model's space marker, spaces are collapsed or trimmed,
    characters are remapped, or characters are out of vocabulary with no byte fallback.

    No BOS or EOS token is added, so a null or empty text has no IDs. Rows are encoded independently,
    so duplicate rows and null document IDs are preserved.
    """
    get_transducer = broadcast_model(
        docs.sparkSession, PieceTransducer, _validate_model(model_path)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids = get_transducer().encode(batch["text"])
            round_trips = pc.equal(
                get_transducer().decode(ids), batch["text"].cast(pa.binary())
            )
            n_tokens = ids.value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch[0],
                    "ids": ids,
                    "n_tokens": n_tokens,
                    "round_trips": round_trips,
                }
            )

    return select_id_and_text(docs).mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>, n_tokens long, round_trips boolean",
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null or empty array decodes to an empty string, and control IDs produce no output. Fallback
    bytes that are invalid UTF-8 become the replacement character. A null or out-of-vocabulary piece
    ID raises an error.
    """
    get_transducer = broadcast_model(
        encoded_df.sparkSession, PieceTransducer, _validate_model(model_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "bytes": get_transducer().decode(batch["ids"]),
                }
            )

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    decoded_df = ids_df.mapInArrow(decode_batches, "doc_id long, bytes binary")
    return decoded_df.select(
        "doc_id", make_valid_utf8(col("bytes").cast("string")).alias("text")
    )


def _validate_model(model_path: str | Path) -> bytes:
    """Return the model file's bytes, rejecting unsupported models on the driver before any task starts."""
    model_bytes = Path(model_path).read_bytes()
    read_piece_model(model_bytes)
    return model_bytes
