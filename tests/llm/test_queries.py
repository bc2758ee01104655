"""Check full-table corpus queries against SQL, tokenizer library and plain Python reference implementations."""

import base64
import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from partyframe.llm import queries
from partyframe.llm.queries_sql import EXACT_DUPLICATE_GROUPS_SQL
from partyframe.llm.shingles import SimilarityParams
from tests.llm.corpora import sort_rows
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_quality import expected_quality_counts
from tests.llm.test_sharding import assert_balanced_shards
from tests.llm.test_token_store import reference_token_ids
from tests.support import assert_matches_sql, database


@pytest.fixture(scope="module")
def folder(data_root):
    """Return the directory of the dataset with nulls if it exists, otherwise that of the default dataset."""
    return data_root / ("odd" if (data_root / "odd").exists() else "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        database(folder)
        .sql("select doc_id, coalesce(text, '') from documents order by doc_id")
        .fetchall()
    )


def test_token_store_round_trip(spark, folder, texts, vocabulary):
    token_ids = reference_token_ids(
        vocabulary(queries.BYTE_LEVEL_TOKENIZER), texts.values()
    )
    token_counts = list(map(len, token_ids))
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]
    expected = zip(texts, accumulate(token_counts, initial=0), token_counts, checksums)
    assert sort_rows(
        queries.token_store_round_trip(spark, str(folder)).collect()
    ) == sort_rows(expected)


def test_shard_assignments(spark, folder, texts):
    rows = queries.shard_assignments(spark, str(folder)).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
    assert_balanced_shards(rows, 40)


def test_exact_duplicate_groups(spark, folder):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, str(folder)),
        EXACT_DUPLICATE_GROUPS_SQL,
        folder,
    )


def test_document_licenses(spark, folder, texts):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    for row in queries.document_licenses(spark, str(folder)).collect():
        assert set(row.licenses) == {
            spdx_id
            for notice, spdx_id in license_by_notice.items()
            if notice in texts[row.doc_id]
        }


def test_archived_captures(spark, folder):
    pages = database(folder).sql(
        "select page_id, encode(coalesce(html, '')) as body, min(page_id) over (partition by body) from pages"
    )
    expected = [
        (page_id, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        + (
            ("response", None, 1)
            if page_id == original_id
            else ("revisit", original_id, 1)
        )
        for page_id, body, original_id in pages.fetchall()
    ]
    assert sort_rows(
        queries.archived_captures(spark, str(folder)).collect()
    ) == sort_rows(expected)


def test_quality_verdicts(spark, folder, texts):
    rows = queries.quality_verdicts(spark, str(folder)).collect()
    assert sort_rows(row[:7] for row in rows) == sort_rows(
        (doc_id, *expected_quality_counts(text)) for doc_id, text in texts.items()
    )


def test_piece_ids(spark, folder, texts, vocabulary):
    tokenizer = SentencePieceProcessor(model_file=str(vocabulary(queries.PIECE_MODEL)))
    actual = {
        row.doc_id: row.round_trips and row.ids
        for row in queries.piece_ids(spark, str(folder)).collect()
    }
    assert actual == {doc_id: tokenizer.encode(text) for doc_id, text in texts.items()}


def test_near_duplicate_components(spark, folder, texts):
    expected = brute_force_components(list(texts.items()), SimilarityParams(3, 0.9))
    assert sort_rows(
        queries.near_duplicate_components(spark, str(folder)).collect()
    ) == sort_rows(expected)
