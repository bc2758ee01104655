import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from partyframe.session import case_sensitive_columns, session_settings
from partyframe.sources.csv_files import with_inferred_types
from partyframe.sources.file_order import FILE_ORDER
from partyframe.sources.tables import (
    TABLE_FORMATS,
    count_records,
    read_table,
    write_table,
)
from tests.support import (
    INF,
    NAN,
    assert_rows,
    make_column_df,
    partition_sizes,
    read_csv_folder,
    table,
    collect_column,
    write_csv_file,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\n\n",
]
EDGE_CASE_TEXTS += [
    "null",
    "NaN",
    r"\N",
    "#note",
    "\N{BYTE ORDER MARK}x",
    "a\0b",
    "\t",
    "é😀",
    "x" * 100_000,
]


@pytest.fixture
def small_splits(spark):
    """Lower the input split size so that files of a few kilobytes are read by multiple tasks."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield


def read_in_file_order(spark, path):
    return [
        tuple(row)
        for row in read_table(spark, path, ordered=True)
        .orderBy(FILE_ORDER)
        .drop(FILE_ORDER)
        .collect()
    ]


@pytest.mark.parametrize("file_format", TABLE_FORMATS)
def test_round_trip_preserves_edge_case_strings(spark, tmp_path, file_format):
    path = str(tmp_path / "new" / "table")
    assert (
        write_table(
            make_column_df(spark, EDGE_CASE_TEXTS, "string").select("x", "id"),
            path,
            file_format,
        )
        == 23
    )
    assert collect_column(read_table(spark, path)) == EDGE_CASE_TEXTS
    assert count_records(spark, path) == 23


@given(
    st.lists(st.none() | st.text() | st.text(' ,"\\\r\n#'), min_size=20, max_size=40)
)
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("texts") / "table")
    write_table(make_column_df(spark, texts, "string"), path)
    assert collect_column(read_table(spark, path)) == texts


def test_csv_round_trip_preserves_types_and_special_floats(spark, tmp_path):
    schema = "d double, i int, l bigint, m decimal(12,3), b boolean, day date, time timestamp_ntz"
    other_values = (
        1,
        2**63 - 1,
        Decimal("1.250"),
        True,
        date(2025, 3, 9),
        datetime(2025, 3, 9, 2, 30, 0, 1),
    )
    rows = [(double, *other_values) for double in (0.1 + 0.2, NAN, INF, -INF, 5e-324)]
    df = table(spark, schema, [*rows, (None,) * 7])
    write_table(df, str(tmp_path / "t"))
    assert read_table(spark, str(tmp_path / "t")).dtypes == df.dtypes
    assert_rows(read_table(spark, str(tmp_path / "t")), df.collect(), tolerance=0)


def test_single_column_table_preserves_nulls(spark, tmp_path):
    write_table(
        make_column_df(spark, EDGE_CASE_TEXTS, "string").select("x"),
        str(tmp_path / "t"),
    )
    assert_rows(read_table(spark, str(tmp_path / "t")), zip(EDGE_CASE_TEXTS))


def test_column_names_differing_only_by_case_remain_distinct(spark, tmp_path):
    with case_sensitive_columns(spark):
        write_table(
            table(spark, "a int, b int, c int", [(1, 2, 3)]).toDF(
                "x_Rome", "x_rome", "a.b,c"
            ),
            f"{tmp_path}/t",
        )
    assert read_table(spark, f"{tmp_path}/t").first().asDict() == {
        "x_Rome": 1,
        "x_rome": 2,
        "a.b,c": 3,
    }


def test_written_csv_is_readable_without_spark(spark, tmp_path):
    write_table(make_column_df(spark, EDGE_CASE_TEXTS, "string"), str(tmp_path / "t"))
    actual = {
        int(record["id"]): record["x"] for record in read_csv_folder(tmp_path / "t")
    }
    assert actual == {index: text or "" for index, text in enumerate(EDGE_CASE_TEXTS)}


@pytest.mark.parametrize("file_format", TABLE_FORMATS)
def test_empty_table_preserves_schema(spark, tmp_path, file_format):
    assert write_table(make_column_df(spark, []), str(tmp_path / "t"), file_format) == 0
    assert read_table(spark, str(tmp_path / "t")).dtypes == [
        ("id", "int"),
        ("x", "double"),
    ]


def test_missing_table_raises_on_read_but_has_zero_record_count(spark, tmp_path):
    with pytest.raises(ValueError, match="does not exist.*absent.csv"):
        read_table(spark, str(tmp_path / "absent.csv"))
    assert count_records(spark, str(tmp_path / "absent.csv")) == 0


@pytest.mark.parametrize(
    ("content", "records"), [("", 0), ("a,b\n", 0), ('a,b\n1,"x\ny"\n\n2,z', 2)]
)
def test_records_are_counted_rather_than_lines(spark, tmp_path, content, records):
    (tmp_path / "t.csv").write_text(content)
    assert count_records(spark, str(tmp_path / "t.csv")) == records


def test_infers_types_only_for_requested_columns(spark, tmp_path):
    header = ["\N{BYTE ORDER MARK}code", "whole", "mixed", "words", "blank"]
    rows = [("007", "1", "1", "one", ""), ("008", "N/A", "2.5e1", "N/A", "null")]
    df = read_table(spark, write_csv_file(tmp_path / "t.csv", header, rows))
    typed_df = with_inferred_types(df, header[1:])
    assert (
        typed_df.schema.simpleString()
        == "struct<code:string,whole:bigint,mixed:double,words:string,blank:double>"
    )
    assert_rows(
        typed_df, [("007", 1, 1.0, "one", None), ("008", None, 25.0, "N/A", None)]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "pieces",
    [["a", ",", '"'], ["a", ",", '"', "\n", "\n\n", '"\n"']],
    ids=["plain", "breaks"],
)
def test_large_csv_is_split_across_partitions(
    spark, tmp_path, small_splits, pieces, line_end
):
    rng = random.Random(2)
    rows = [
        (str(index), *("".join(rng.choices(pieces, k=3)) for _ in "xy"))
        for index in range(900)
    ]
    rows[450] = ("450", "spans several splits", "".join(rng.choices(pieces, k=4000)))
    (tmp_path / "party").mkdir()
    for name, file_rows in {"first.csv": rows[:700], "second.csv": rows[700:]}.items():
        write_csv_file(tmp_path / "party" / name, ["id", "x", "y"], file_rows, line_end)

    assert read_in_file_order(spark, str(tmp_path / "party")) == rows
    df = read_table(spark, str(tmp_path / "party"))
    assert max(partition_sizes(df)) < 300
    assert with_inferred_types(df, ["id"]).dtypes[0] == ("id", "bigint")


@pytest.mark.parametrize("strays", [1, 2])
def test_unescaped_quotes_in_large_csv_do_not_drop_records(
    spark, tmp_path, small_splits, strays
):
    # Synthetic test file with unescaped quotes.
    rows = [
        (str(index), '5" disk' if index in (10, 600)[:strays] else "tape")
        for index in range(900)
    ]
    (tmp_path / "t.csv").write_text(
        "".join(f"{key},{text}\n" for key, text in [("id", "x"), *rows])
    )
    assert read_in_file_order(spark, str(tmp_path / "t.csv")) == rows


def test_rejects_files_with_mismatched_headers(spark, tmp_path, small_splits):
    write_csv_file(tmp_path / "first.csv", ["a", "b"], [("1", "x\ny")] * 300)
    write_csv_file(tmp_path / "second.csv", ["b", "a"], [("x\ny", "1")] * 300)
    with pytest.raises(ValueError, match="different headers"):
        read_table(spark, str(tmp_path)).collect()


def test_infers_numeric_type_only_for_valid_numbers(spark, tmp_path):
    rows = [("1D", " .5"), ("2F", "-Infinity")]
    typed_df = with_inferred_types(
        read_table(spark, write_csv_file(tmp_path / "t.csv", ["seat", "x"], rows))
    )
    assert_rows(typed_df, [("1D", 0.5), ("2F", -INF)])
