import gzip
import json
import zlib

import pytest

from partyframe.llm.corpus import materialize
from partyframe.llm.warc import assemble_captures, read_records, resolve_revisits
from partyframe.llm.warc_writer import write_archives
from tests.llm.corpora import sort_rows, with_clashing_columns
from tests.support import table

PAGE_SCHEMA = "page_id long, url string, html string"

# All pages and crawl records in this module, including the corrupt ones, are synthetic test data.
PAGES = [
    (1, "http://a.example/x?q=1", "<p>shared</p>"),
    (0, "http://b.example", "<p>shared</p>"),
    (0, "http://b.example", "<p>shared</p>"),
    (2, None, None),
    (3, "http://c.example/ä b\r\nWARC-Type: forged", ""),
    (4, "no address", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n文字"),
    (None, "http://d.example/", "long " * 300_000),
]


def record(record_type, record_id, *concurrent_to, block=b""):
    link_headers = "".join(
        f"warc-concurrent-to:\r\n <urn:{linked_id}>\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\n{link_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    write_archives(
        with_clashing_columns(table(spark, PAGE_SCHEMA, PAGES)), str(archive_dir)
    )
    return archive_dir


def test_each_page_round_trips_as_one_capture(spark, archive):
    (archive / "left-by-a-lost-task.warc").write_bytes(record("response", "stray"))
    pages, capture_types = [], []
    for capture in resolve_revisits(
        materialize(assemble_captures(materialize(read_records(spark, str(archive)))))
    ).collect():
        (request,), (metadata,), original = (
            capture.requests,
            capture.metadata,
            capture.original or capture,
        )
        assert (
            request.http_head.startswith("GET /")
            and request.target_uri == capture.response.target_uri
        )
        assert capture.capture_id.startswith("<urn:uuid:")
        page_metadata = json.loads(metadata.payload)
        original_metadata = json.loads(original.metadata[0].payload)
        pages.append(
            (
                page_metadata["page_id"],
                page_metadata["url"],
                original.response.payload.decode(),
            )
        )
        capture_types.append(
            (
                page_metadata["page_id"],
                capture.response.record_type,
                original_metadata["page_id"],
            )
        )
    assert sort_rows(pages) == sort_rows(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )
    revisits = sort_rows(entry for entry in capture_types if entry[1] != "response")
    assert revisits == [(0, "revisit", 0), (1, "revisit", 0), (3, "revisit", 2)]


def test_each_record_is_a_separate_gzip_member(archive):
    n_members = 0
    files = list(archive.glob("*.warc.gz"))
    for remaining in (file.read_bytes() for file in files):
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
                b"Content-Length: %d" % (len(block) - 4)
            )
            n_members = n_members + 1
            remaining = decompressor.unused_data
    assert n_members == 3 * len(PAGES) + len(files)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_archives(
        table(spark, PAGE_SCHEMA, PAGES[:5]), str(tmp_path / "a"), min_revisit_bytes=1
    )
    assert (
        read_records(spark, str(tmp_path / "a"))
        .filter("record_type = 'revisit'")
        .count()
        == 2
    )


def test_resolves_concurrent_to_links_in_both_directions_and_across_files(
    spark, tmp_path
):
    plain_records = [
        record("warcinfo", "i"),
        record("response", "a"),
        record("request", "b-request"),
    ]
    plain_records += [record("metadata", "x", "gone")]
    gzip_records = [
        record("request", "a-request", "a"),
        record("metadata", "a-1", "a-request"),
    ]
    gzip_records += [
        record("response", "b", "b-request", "a"),
        record("metadata", "b-1", "b-request"),
    ]
    gzip_records += [record("metadata", "a-2", "a"), record("resource", "c")]
    (tmp_path / "first.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records * 2)))

    def get_ids(records):
        return [record.record_id[5:-1] for record in records if record]

    captures = assemble_captures(
        materialize(read_records(spark, str(tmp_path)))
    ).collect()
    assert sort_rows(
        (get_ids([row.response]), get_ids(row.requests), get_ids(row.metadata))
        for row in captures
    ) == [
        (["a"], ["a-request"], ["a-1", "a-2"]),
        (["b"], ["b-request"], ["b-1"]),
        (["c"], [], []),
        ([], [], ["x"]),
    ]


def test_reports_corruption_after_reading_valid_records(spark, tmp_path):
    valid_record = record("response", "a")
    long_record = record("response", "b", block=bytes(range(256)) * 9)
    (tmp_path / "cut.warc").write_bytes(valid_record + long_record[:-100])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(long_record)[:-100]
    )
    (tmp_path / "noise.warc").write_bytes(valid_record + b"noise")
    rows = read_records(spark, str(tmp_path)).collect()
    assert (
        sort_rows((row.record_id, bool(row.problem)) for row in rows)
        == [("<urn:a>", False)] * 3 + [(None, True)] * 3
    )


def test_writes_empty_archive_and_rejects_overwrite(spark, tmp_path):
    write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path / "a"))
    assert assemble_captures(read_records(spark, str(tmp_path / "a"))).collect() == []
    with pytest.raises(ValueError, match="exists"):
        write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path / "a"))


def test_splits_skewed_capture_into_bounded_continuation_rows(spark, shuffles_only):
    # Simulate a faulty crawl with a hot key: many requests reference one response, each with its own metadata record.
    rows = [
        ("hot", "response", [], None),
        ("again", "revisit", [], "hot"),
        ("lone", "request", ["again"], None),
    ]
    rows += [(f"q{index}", "request", ["hot"], None) for index in [0, *range(300)]]
    rows += [(f"m{index}", "metadata", [f"q{index}"], None) for index in range(300)]
    records_df = table(
        spark,
        "record_id string, record_type string, concurrent_to array<string>, refers_to string",
        rows,
    )
    captures = resolve_revisits(
        assemble_captures(records_df, max_companions=20)
    ).collect()

    primary_rows = {row.capture_id: row for row in captures if row.part is None}
    continuation_rows = [row for row in captures if row.part is not None]
    assert (
        len(captures) == len(continuation_rows) + 2
        and primary_rows["again"].original.response.record_id == "hot"
    )
    assert [request.record_id for request in primary_rows["again"].requests] == ["lone"]
    assert sorted(
        int(request.record_id[1:])
        for row in continuation_rows
        for request in row.requests
    ) == list(range(300))
    for row in continuation_rows:
        assert (row.capture_id, row.response) == ("hot", None) and len(
            row.requests
        ) <= 40
        assert [metadata.concurrent_to for metadata in row.metadata] == [
            [request.record_id] for request in row.requests
        ]
