import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from partyframe.llm.crf import LinearChainCRF
from partyframe.llm.quality import (
    PRIOR_LINE_MODEL,
    fit_line_model,
    score_quality,
    filter_quality_documents,
)
from partyframe.llm.queries import table as stored_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    documents,
    sort_rows,
    with_clashing_columns,
    random_words,
)
from tests.support import table

MENU = "Home | News | Sport | Weather | Log in >>"


def make_prose(n_words, seed):
    digits_to_letters = str.maketrans("0123456789", "aeioutnrsl")
    return (
        " ".join(random_words(n_words, seed)).translate(digits_to_letters).capitalize()
        + "."
    )


def expected_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_base_counts_match_reference(spark):
    texts = [
        *edge_case_texts(1500),
        *("\n".join(random_words(60, seed, vocabulary=3 + seed)) for seed in range(12)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    scored_rows = score_quality(with_clashing_columns(documents(spark, rows))).collect()
    assert sort_rows(row[:7] for row in scored_rows) == sort_rows(
        (doc_id, *expected_quality_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in scored_rows)


def test_labels_lines_in_context_and_filters_by_content_share(spark):
    article = [
        MENU,
        "Contact",
        MENU + " | Help",
        make_prose(60, 1),
        "Contact us",
        make_prose(60, 2),
    ]
    portal = [" | ".join(random_words(30, seed)) for seed in range(4)] + [
        make_prose(60, 3)
    ]
    docs = with_clashing_columns(
        documents(spark, enumerate(["\n".join(article), "\n".join(portal), None]))
    )
    article_row, portal_row, null_row = score_quality(docs).orderBy("doc_id").collect()
    assert (
        article_row.line_is_content == [False, False, False, True, True, True]
        and article_row.kept
    )
    assert (
        portal_row.line_is_content == [False] * 4 + [True]
        and not portal_row.base_failed
        and not portal_row.kept
    )
    assert (null_row.line_is_content, null_row.content_share, null_row.kept) == (
        [],
        0.0,
        False,
    )
    assert (
        filter_quality_documents(docs).collect() == docs.filter("doc_id = 0").collect()
    )


def test_crf_viterbi_and_expectations_match_brute_force():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    chains = rng.normal(size=(9, 6, 3))
    label_sequences = np.array(list(product([0, 1], repeat=6)))
    transition_counts = np.array(
        [
            np.bincount([2 * a + b for a, b in pairwise(labels)], minlength=4)
            for labels in label_sequences
        ]
    )
    scores = (
        chains @ model.weights @ label_sequences.T
        + transition_counts @ model.transitions.ravel()
    )
    probabilities = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)

    decoded = [
        model.viterbi((features @ model.weights).tolist()) for features in chains
    ]
    assert decoded == label_sequences[scores.argmax(axis=1)].tolist()
    marginals, transitions = model.expectations(chains)
    assert marginals == pytest.approx(probabilities @ label_sequences)
    assert transitions.ravel() == pytest.approx(
        (probabilities @ transition_counts).sum(axis=0)
    )


def test_trained_model_classifies_held_out_documents(spark, data_root):
    docs, labels = (
        stored_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
    assert not np.allclose(model.weights, PRIOR_LINE_MODEL.weights)
    held_out = (
        score_quality(docs, model)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert (
        np.mean(
            [
                (row.content_share >= 0.5) == row.quality
                for row in held_out
                if row.n_words >= 50
            ]
        )
        >= 0.98
    )
    assert all(row.kept == row.quality for row in held_out if not row.base_failed)


@pytest.mark.parametrize(
    "labels", [[], [(4, 1), (5, None), (None, 0), (6, 1), (7, 0), (7, 1)]]
)
def test_falls_back_to_prior_without_both_classes(spark, labels):
    model = fit_line_model(
        documents(spark, EDGE_CASE_ROWS),
        table(spark, "doc_id long, quality int", labels),
    )
    assert model is PRIOR_LINE_MODEL


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(documents(spark, [])).collect()
        == filter_quality_documents(documents(spark, [])).collect()
        == []
    )
