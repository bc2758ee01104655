import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from partyframe.llm.token_ids import TokenIdEncoder
from partyframe.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    documents,
    sort_rows,
    with_clashing_columns,
    random_words,
)

EOS_ID = 2
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (1000 - index, " ".join(random_words(30, index, vocabulary=60)))
        for index in range(600)
    ),
]


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_ID]
        for text in texts
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("tokens") / "a store"


@pytest.fixture(scope="module")
def store(spark, vocabulary, folder):
    docs = with_clashing_columns(documents(spark, ROWS))
    return write_token_store(
        docs,
        str(folder),
        vocabulary("byte_bpe_50k.json"),
        EOS_ID,
        dictionary_bytes=8192,
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary, name):
    texts = edge_case_texts(4000)
    encoder = TokenIdEncoder(vocabulary(name).read_bytes(), EOS_ID)
    encoded = encoder.encode(pa.array(texts[:2000])) + encoder.encode(
        pa.array(texts)[2000:]
    )
    assert [
        np.frombuffer(ids, encoder.dtype).tolist() for ids in encoded
    ] == reference_token_ids(vocabulary(name), texts)


def test_large_token_ids_use_four_bytes(vocabulary):
    encoder = TokenIdEncoder(vocabulary("byte_bpe_50k.json").read_bytes(), 70_000)
    assert encoder.encode(pa.array([""])) == [(70_000).to_bytes(4, "little")]


def test_documents_round_trip_in_doc_id_order(store, vocabulary):
    rows = store.read().orderBy("start").collect()
    expected = reference_token_ids(
        vocabulary("byte_bpe_50k.json"), [text for _, text in ROWS]
    )
    assert sort_rows((row.doc_id, row.ids) for row in rows) == sort_rows(
        zip([row[0] for row in ROWS], expected)
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert store.manifest["n_tokens"] == sum(map(len, expected))


def test_reads_selected_documents_via_index(store, vocabulary):
    rows = (
        store.read(store.index().filter("doc_id in (4, 500, 520)"), as_bytes=True)
        .orderBy("doc_id")
        .collect()
    )
    expected = reference_token_ids(
        vocabulary("byte_bpe_50k.json"),
        [dict(ROWS)[doc_id] for doc_id in (4, 500, 520)],
    )
    assert [zlib.crc32(row.ids) for row in rows] == [
        zlib.crc32(np.array(ids, "<u4")) for ids in expected
    ]


def test_frames_are_standard_zstd_and_dictionary_shrinks_short_frames(store, folder):
    entry = store.index().filter("doc_id = 700").first()
    frame = (folder / entry.file).read_bytes()[
        entry.offset : entry.offset + entry.length
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (folder / "dictionary.zstd").read_bytes()
    )
    serialized = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert len(serialized) == 2 * entry.n_tokens
    assert len(frame) < 0.8 * len(
        zstandard.ZstdCompressor(write_checksum=True).compress(serialized)
    )


def test_allows_empty_store_but_rejects_missing_store_overwrite_and_wrong_dictionary(
    spark, vocabulary, tmp_path
):
    path = str(tmp_path / "store")
    tokenizer_path = vocabulary("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="no complete"):
        TokenStore(spark, path)
    assert (
        write_token_store(documents(spark, []), path, tokenizer_path, EOS_ID)
        .read()
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="exists"):
        write_token_store(documents(spark, []), path, tokenizer_path, EOS_ID)
    (tmp_path / "store/dictionary.zstd").write_bytes(b"damage made up for the test")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, path)
