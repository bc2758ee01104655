from pyspark.sql.functions import col

from partyframe.functions.json_text import get_raw_field, with_json_object
from tests.support import make_column_df, get_physical_plan, collect_column

FIELDS = {"stage": "string", "progress": "double"}


def parse_json_texts(spark, payloads):
    return with_json_object(
        make_column_df(spark, payloads, "string"), "x", "body", FIELDS
    )


def test_requires_single_complete_json_object(spark):
    # These malformed payloads are synthetic.
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"a"',
        "[]",
        "[{}]",
        "{",
        '{"stage": "a"',
        "{'stage': 'a'}",
        '{"a": NaN}',
    ]
    payloads += [
        "{} trailing",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": 1,}',
        '{"a": "line\nbreak"}',
    ]
    assert collect_column(parse_json_texts(spark, payloads), "body") == [None] * len(
        payloads
    )


def test_extracts_only_top_level_fields(spark):
    payloads = [
        "{}",
        ' {"stage": "a", "progress": 1}\n',
        '{"result": {"stage": "inner"}}',
        '{"stage": "\\u00e9"}',
    ]
    bodies = collect_column(parse_json_texts(spark, payloads), "body")
    assert [(body.stage, body.progress) for body in bodies] == [
        (None, None),
        ("a", 1.0),
        (None, None),
        ("é", None),
    ]


def test_type_mismatch_nulls_only_affected_field(spark):
    payloads = [
        f'{{"progress": {value}, "stage": "a"}}'
        for value in ('"half"', '""', "true", "[1]", '{"stage": "b"}')
    ]
    assert [
        (body.stage, body.progress)
        for body in collect_column(parse_json_texts(spark, payloads), "body")
    ] == [("a", None)] * 5


def test_json_is_parsed_once_for_multiple_references(spark):
    df = (
        parse_json_texts(spark, ["{}"])
        .filter("body.stage = 'a' or body.progress > 0")
        .select("body.*")
    )
    assert get_physical_plan(df).count("from_json") == 1


def test_raw_field_preserves_number_formatting(spark):
    payloads = [
        '{"t": 1.50}',
        '{"t":2e3}',
        '{"t": "3 s"}',
        '{"t": null}',
        '{"a": {"t": 1}}',
        '{"t": "\\"t\\": 1"}',
    ]
    raw_df = make_column_df(spark, payloads, "string").withColumn(
        "x", get_raw_field(col("x"), "t")
    )
    assert collect_column(raw_df) == ["1.50", "2e3", "3 s", None, None, '"t": 1']
