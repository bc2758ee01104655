"""Files written by failed task attempts must not be visible to readers."""

from pyspark import TaskContext

from partyframe.llm import token_store, warc_writer
from partyframe.llm.warc import read_records
from tests.llm.corpora import documents


def fail_first_attempt(write_fn):
    def wrapper(*args):
        yield from write_fn(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    return wrapper


def test_task_retry_does_not_duplicate_token_store_documents(
    spark, vocabulary, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        token_store, "_write_frames", fail_first_attempt(token_store._write_frames)
    )
    docs = documents(spark, [(1, "a"), (2, "")])
    tokenizer_path = vocabulary("byte_bpe_50k.json")
    store = token_store.write_token_store(
        docs, str(tmp_path / "store"), tokenizer_path, 2
    )
    assert sorted(store.read().collect()) == [(1, 0, 2, [64, 2]), (2, 2, 1, [2])]
    assert (
        len(list(tmp_path.glob("store/frames/*")))
        == 2 * store.index().select("file").distinct().count()
    )


def test_task_retry_does_not_duplicate_warc_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc_writer._ArchiveWriter,
        "write_file",
        fail_first_attempt(warc_writer._ArchiveWriter.write_file),
    )
    pages = spark.range(3).selectExpr(
        "id as page_id", "'http://a.example' as url", "string(id) as html"
    )
    warc_writer.write_archives(pages, str(tmp_path / "archive"))
    responses = (
        read_records(spark, str(tmp_path / "archive"))
        .filter("record_type = 'response'")
        .collect()
    )
    assert sorted(row.payload for row in responses) == [b"0", b"1", b"2"]
    assert len(list(tmp_path.glob("archive/*.gz"))) == 2 * len(
        {row.file for row in responses}
    )
