import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from partyframe.functions import csv_text
from tests.support import make_column_df, collect_column

RECORDS = st.lists(st.text('ab ,"\r\n\\é😀', max_size=6), min_size=2, max_size=5)


def parse_fields(spark, texts):
    fields = transform(csv_text.split_raw_fields(col("x")), csv_text.unquoted)
    return collect_column(
        make_column_df(spark, texts, "string").withColumn("x", fields)
    )


def as_csv(record):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(record)
    return buffer.getvalue().removesuffix("\r\n")


def opens_a_field(line):
    return csv_text.ends_inside_quotes(line, starts_inside=False)


def stays_in_a_field(line):
    return csv_text.ends_inside_quotes(line, starts_inside=True)


@given(st.lists(RECORDS, min_size=20, max_size=40))
def test_fields_round_trip_through_csv_writer(spark, records):
    assert parse_fields(spark, map(as_csv, records)) == records


def test_malformed_quoting_returns_null(spark):
    # These malformed records are synthetic.
    assert (
        parse_fields(spark, ['"open,b', 'a"b,c', '"a"b,c', ' "a",b', "a\nb,c"])
        == [None] * 5
    )


def test_long_field_is_not_truncated(spark):
    field = 'say "hi", then\n' * 50_000
    assert parse_fields(spark, [as_csv(["first", field])]) == [["first", field]]


@pytest.mark.parametrize(
    ("test", "accepted", "refused"),
    [
        (
            csv_text.is_whole_number,
            ["0", "-7", "+007", "9" * 18],
            ["9" * 19, "1.0", "1\n", " 1", "١"],
        ),
        (
            csv_text.is_number,
            ["1", "-1.50", "2E-3", "9" * 30],
            ["1.", "1e", "1d", "0x1", "Infinity", "1 "],
        ),
        (
            opens_a_field,
            ['"', 'a,"b', '"a","b""c,'],
            ["a,b", '"a"', '5" disk', 'a,"b"c"'],
        ),
        (
            stays_in_a_field,
            ["", "a,b", 'a""b', 'a","b', 'a"b,"c'],
            ['"', 'a,b",c', 'a""b","c"\r', '5" disk', 'a"b"'],
        ),
    ],
)
def test_text_predicates_match_expected_values(spark, test, accepted, refused):
    df = make_column_df(spark, [*accepted, *refused], "string")
    assert collect_column(df.filter(test(col("x")))) == accepted
