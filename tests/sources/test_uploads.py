import pytest

from partyframe.jobs.uploads import ingest_uploads
from partyframe.plans import joins
from partyframe.sources.uploads import infer_file_schemas, scan_records
from tests.support import assert_rows, table

SCHEMA = {"uid": "string", "age": "bigint", "note": "string"}

# Synthetic test uploads, including deliberately malformed records.
UPLOADS = [
    ("one", "\N{BYTE ORDER MARK}uid,age,note"),
    ("two", '"age",uid'),
    ("one", 'u1,30,"a, ""b""\nc"'),
    ("two", "+7, u2 "),
    ("one", '"NA",null,""'),
    ("one", "u3,thirty,x"),
    ("one", "u4,40"),
    ("one", 'u5,50,"open'),
    ("two", ""),
    ("header only", "uid"),
    ("bad header", '"uid'),
    ("bad header", "u6"),
]


@pytest.fixture(params=[0, joins.MAX_BROADCAST_BYTES], ids=["many files", "few files"])
def records(spark, request, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", request.param)
    rows = [(index, *upload) for index, upload in enumerate(UPLOADS)]
    return table(spark, "record_id long, file_name string, csv_text string", rows)


def test_casts_valid_rows_and_quarantines_invalid_rows_with_raw_text(records, tmp_path):
    valid, invalid = ingest_uploads(
        records, SCHEMA, str(tmp_path / "rows"), str(tmp_path / "quarantine")
    )
    assert_rows(
        valid,
        [
            (2, "one", "u1", 30, 'a, "b"\nc'),
            (3, "two", " u2 ", 7, None),
            (4, "one", None, None, None),
        ],
    )
    expected_errors = {5: "number", 6: "shape", 7: "shape", 8: "shape", 11: "shape"}
    assert_rows(
        invalid,
        [(index, *UPLOADS[index], error) for index, error in expected_errors.items()],
    )


def test_infers_types_from_all_well_formed_records(records):
    expected = [
        ("one", 1, "uid", "string", 2, 1),
        ("one", 2, "age", "string", 2, 1),
        ("one", 3, "note", "string", 2, 1),
        ("two", 1, "age", "bigint", 1, 0),
        ("two", 2, "uid", "string", 1, 0),
        ("header only", 1, "uid", "double", 0, 0),
    ]
    assert_rows(infer_file_schemas(records), expected)


def test_rejects_unsupported_type(records):
    with pytest.raises(ValueError, match="date"):
        scan_records(records, {"uid": "date"})
