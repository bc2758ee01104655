from collections import Counter

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from partyframe.llm.corpus import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    with_clashing_columns,
    random_words,
)
from tests.llm.test_quality import make_prose
from tests.support import table


@pytest.fixture
def labelled_folder(data_root, vocabulary):
    return str(data_root / "sf0.001")


def test_each_stage_removes_expected_rows(spark, labelled_folder):
    clean_texts = {
        doc_id: make_prose(150, doc_id) for doc_id in [None, *range(100, 140)]
    } | {140: make_prose(30_000, "long")}
    low_quality_rows = [
        (200, " | ".join(random_words(200, "menu"))),
        (201, "again " * 99),
        *EDGE_CASE_ROWS[:5],
    ]
    duplicate_rows = [
        (300, clean_texts[100]),
        (101, clean_texts[101]),
        (301, f"{clean_texts[102]} And more."),
    ]
    docs = with_clashing_columns(
        documents(spark, [*clean_texts.items(), *low_quality_rows, *duplicate_rows])
    )
    docs = input_df = docs.withColumn("source", when(col("doc_id") >= 110, "web"))

    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, labelled_folder))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert id_counts["quality_rules"] == Counter([*clean_texts, 300, 101, 301])
    assert id_counts["exact_dedup"] == Counter({*clean_texts, 300, 301} - {100})
    assert id_counts["near_dedup"] == Counter({*clean_texts, 300} - {100})
    assert (
        set(id_counts["mix_sources"]) <= set(id_counts["near_dedup"])
        and max(id_counts["mix_sources"].values()) == 2
    )
    assert (
        id_counts["sentencepiece"] == id_counts["mix_sources"]
        and docs.filter("not round_trips").isEmpty()
    )


def test_pipeline_handles_empty_corpus(spark, vocabulary, tmp_path):
    table(spark, "doc_id long, text string, source string", []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
