"""Strict parsing of JSON stored in string columns.

Where a value's JSON type matters, it is stored as a tagged string: before parsing, a tag is inserted
after the opening quote of every JSON string, including object keys. A tagged value therefore starts
with the tag if it was a string, and is JSON otherwise. Unlike Spark's VARIANT type, this tolerates
objects with duplicate keys.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    transform,
    when,
)

from partyframe.functions.columns import column, quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Random suffixes keep these markers from colliding with input data.
_END_SENTINEL = f"end_{uuid.uuid4().hex[:12]}"
_NAN_PLACEHOLDER = f'["nan_{uuid.uuid4().hex[:12]}"]'
_TAG = "'"
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator to block predicate pushdown, so filters do not re-evaluate it."""
    return explode(array(value))


def with_json_object(
    df: DataFrame, input_col: str, output_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse the JSON in `input_col` into `output_col`, a struct of the top-level `fields` (name to SQL type).

    The struct is null unless the input is exactly one complete JSON object.
    """
    fields_ddl = ", ".join(
        f"{quoted(name)}: {dtype}"
        for name, dtype in {**fields, _END_SENTINEL: "string"}.items()
    )
    return _with_parsed_json(df, column(input_col), output_col, f"struct<{fields_ddl}>")


def with_json_members(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add `output_col`: a map of keys to tagged values, or null unless `input_col` is exactly one JSON object."""
    tagged_json = regexp_replace(column(input_col), f'"({_STRING_REST})', f'"{_TAG}$1')
    parsed_df = _with_parsed_json(df, tagged_json, output_col, "map<string, string>")
    return parsed_df.withColumn(
        output_col, evaluate_once(_deduplicate_members(column(output_col)))
    )


def mask_nan(text: Column) -> Column:
    """Replace each unquoted `NaN`, as emitted by Python, with a placeholder array that is valid JSON."""
    masked = regexp_replace(
        text, rf'\G((?:[^"N]++|"{_STRING_REST})*+)NaN', f"$1{_NAN_PLACEHOLDER}"
    )
    return when(text.contains("NaN"), masked).otherwise(text)


def unmask_nan(text: Column, replacement: str) -> Column:
    """Replace each `NaN` placeholder in compact JSON with `replacement`."""
    return replace(text, lit(_NAN_PLACEHOLDER), lit(replacement))


def get_raw_field(text: Column, name: str) -> Column:
    """Extract a top-level field as a string, preserving number formatting: `1.50` does not become `1.5`."""
    numbers_quoted = regexp_replace(
        text, rf'("{re.escape(name)}"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"'
    )
    return get_json_object(numbers_quoted, f"$['{name}']")


def as_text(value: Column) -> Column:
    """Strip the tag from a tagged value, or return null if it is not a JSON string."""
    return when(value.startswith(_TAG), substr(value, lit(2)))


def parse_tagged_object(value: Column) -> Column:
    """Parse a tagged value into a map of keys to tagged values, or return null if it is not a JSON object."""
    return when(
        value.startswith("{"),
        _deduplicate_members(from_json(value, "map<string, string>")),
    )


def parse_tagged_array(value: Column) -> Column:
    """Parse a tagged value into an array, or return null if it is not a JSON array."""
    return when(value.startswith("["), from_json(value, "array<string>"))


def _with_parsed_json(
    df: DataFrame, text: Column, output_col: str, object_type: str
) -> DataFrame:
    # Spark ignores trailing content after the first JSON value. Parse `[text, sentinel]` to detect it.
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":""}}]'))
    parsed_df = df.withColumn(
        output_col,
        evaluate_once(
            from_json(wrapped, f"array<{object_type}>", _STRICT_JSON_OPTIONS)
        ),
    )
    elements = column(output_col)
    is_single_object = (array_size(elements) == 2) & get(elements, 1)[
        _END_SENTINEL
    ].isNotNull()
    return parsed_df.withColumn(output_col, when(is_single_object, get(elements, 0)))


def _deduplicate_members(members: Column) -> Column:
    """Untag and deduplicate a parsed object's keys, keeping the last value for each key."""

    def deduplicate_entries(entries: Column) -> Column:
        keys, values = entries["key"], entries["value"]
        return transform(
            array_distinct(keys),
            lambda key: struct(
                as_text(key), get(values, array_position(keys, key).cast("int") - 1)
            ),
        )

    # Wrap the object in a single-element array so it is parsed once, not on every reference in the lambda.
    return map_from_entries(
        transform(array(reverse(map_entries(members))), deduplicate_entries)[0]
    )
