import random
import re
from functools import cache

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from partyframe.llm.character_map import CharacterMap
from partyframe.llm.piece_model import read_piece_model
from partyframe.llm.piece_transducer import PieceTransducer
from partyframe.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    documents,
    sort_rows,
    with_clashing_columns,
)
from tests.support import table

# Serialized protobuf fields that override a model's settings when appended to the model file.
UNIGRAM_MODEL_TYPE = b"\x12\x02\x18\x01"
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
REMOVE_EXTRA_WHITESPACES = b"\x1a\x02\x20\x01"
ESCAPE_WHITESPACES = b"\x1a\x02\x28\x01"
NO_BYTE_FALLBACK = b"\x12\x03\x98\x02\x00"
WORD_MODEL_TYPE = b"\x12\x02\x18\x03"
# A synthetic character map that is only one byte long.
CORRUPT_CHARACTER_MAP = b"\x1a\x03\x12\x01x"


@pytest.fixture(scope="module")
def model(vocabulary):
    return vocabulary("piece_bpe_32k.model")


def assert_matches_sentencepiece(model_proto, texts):
    transducer = PieceTransducer(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert [text.decode() for text in transducer.decode(ids).to_pylist()] == list(
        map(reference.decode, ids.to_pylist())
    )


def unnormalised_texts():
    """Generate synthetic text with ligatures, full-width and combining forms, control characters and Unicode spaces."""
    fragments = [
        *"aeA \n\x00\x01ﬁ①Ａｶﾞ㍿¨ßİ▁ﷺ",
        *"\u0301\u0323\u1100\u1161\u11a8\u200b\u3000\ufeff",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]


@pytest.mark.parametrize("override", [b"", NO_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES])
def test_shortest_path_matches_sentencepiece_bpe(model, override):
    assert_matches_sentencepiece(
        model.read_bytes() + override,
        [*edge_case_texts(5000), " " * 45, "=" * 70, "a" * 33],
    )


@pytest.mark.parametrize(
    ("rules", "tidies_spaces"), [("nmt_nfkc", True), ("nmt_nfkc_cf", False)]
)
def test_character_map_is_applied_before_tokenization(model, rules, tidies_spaces):
    normalizer = SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=tidies_spaces,
    )
    model_proto = model.read_bytes() + normalizer.serialized_model_proto()
    assert_matches_sentencepiece(
        model_proto, [*unnormalised_texts(), *edge_case_texts(1000)]
    )


def test_character_map_matches_sentencepiece_for_all_characters(model):
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=False,
        escape_whitespaces=False,
        remove_extra_whitespaces=False,
    )
    compiled_map = read_piece_model(
        model.read_bytes() + normalizer.serialized_model_proto() + ESCAPE_WHITESPACES
    ).character_map
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    assert CharacterMap(compiled_map).rewrite(pa.array([text, ""])).to_pylist() == [
        normalizer.normalize(text),
        "",
    ]


def test_consecutive_unknown_characters_map_to_one_id_without_byte_fallback(model):
    model_proto = (
        re.sub(rb"\n\x0f\n\x06<0x..>\x15\0\0\0\0\x18\x06", b"", model.read_bytes())
        + NO_BYTE_FALLBACK
    )
    assert_matches_sentencepiece(
        model_proto, ["\U000e0041" * 3, "", "\n\n", *edge_case_texts(3000)]
    )
    assert_matches_sentencepiece(
        model_proto + NO_DUMMY_PREFIX, ["\n\n", "\n", "", "\na\n", ""]
    )


def test_unigram_shortest_path_maximizes_score(model):
    model_proto = model.read_bytes() + UNIGRAM_MODEL_TYPE
    reference = SentencePieceProcessor(model_proto=model_proto)
    scores = {
        reference.id_to_piece(index): reference.get_score(index)
        for index in range(259, reference.vocab_size())
    }

    @cache
    def get_best_score(text):
        splits = [(text[:end], text[end:]) for end in range(1, len(text) + 1)]
        return max(
            (
                scores[piece] + get_best_score(suffix)
                for piece, suffix in splits
                if piece in scores
            ),
            default=0,
        )

    # SentencePiece sums scores in float32, which is too imprecise for this model, so check all segmentations instead.
    texts = [
        "Tokenization of unheardof wordforms, internationally",
        "Ünïcödé  文字",
        "thereinafter anheat",
    ]
    for text, ids in zip(
        texts, PieceTransducer(model_proto).encode(pa.array(texts)).to_pylist()
    ):
        assert reference.decode(ids) == text
        assert sum(map(reference.get_score, ids)) == get_best_score(
            f" {text}".replace(" ", "▁")
        )


def test_encodes_and_decodes_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (9, "a▁mark")]
    reference = SentencePieceProcessor(model_file=str(model))
    encoded = encode_pieces(
        with_clashing_columns(documents(spark, rows, partitions=1)), model
    ).collect()
    expected = [
        (doc_id, ids := reference.encode(text or ""), len(ids), doc_id != 9)
        for doc_id, text in rows
    ]
    assert sort_rows(encoded) == sort_rows(expected)

    token_rows = [row[:2] for row in expected] + [
        (20, None),
        (21, [1, 264, 0, 2]),
        (22, [3 + 0xFF, 264]),
    ]
    decoded = decode_pieces(
        table(spark, "doc_id long, ids array<int>", token_rows, partitions=1), model
    ).collect()
    assert sort_rows(decoded) == sort_rows(
        (doc_id, reference.decode(ids or [])) for doc_id, ids in token_rows
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_rejects_out_of_range_ids_and_unsupported_models(model):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        PieceTransducer(model.read_bytes()).decode(pa.array([[32_000]]))
    with pytest.raises(ValueError, match="character map"):
        PieceTransducer(model.read_bytes() + CORRUPT_CHARACTER_MAP)
    with pytest.raises(ValueError, match="word or character pieces"):
        PieceTransducer(model.read_bytes() + WORD_MODEL_TYPE)
