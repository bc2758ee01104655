"""Expressions for parsing RFC 4180 CSV records and inferring field types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "NaN", "null")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_STRICT_FIELD = rf'"{_QUOTED_TEXT}"|[^",\r\n]*+'
_UNQUOTED_FIELD = r'(?!")[^,]*+'
_INTEGER = r"\A[+-]?[0-9]{1,18}\z"
_NUMBER = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_LOOSE_NUMBER = r"(?i)\A *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf(?:inity)?) *+\z"


def split_raw_fields(record: Column, bare_quotes: bool = False) -> Column:
    """Split a record into fields with quotes preserved, or return null if its quoting is malformed.

    With `bare_quotes`, a field that does not start with a quote may contain quotes and carriage returns.
    """
    field_pattern = (
        f'"{_QUOTED_TEXT}"|{_UNQUOTED_FIELD}' if bare_quotes else _STRICT_FIELD
    )
    return when(~record.rlike(r'["\r\n]'), split(record, ",")).when(
        record.rlike(rf"\A(?:{field_pattern})(?:,(?:{field_pattern}))*+\z"),
        regexp_extract_all(concat(record, lit(",")), lit(f"({field_pattern}),"), 1),
    )


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one.

    Quotes open only at the start of a field. After a closing quote, the field continues to the next comma.
    """
    text = concat(lit('"'), line) if starts_inside else line
    has_unclosed_quote = text.rlike(
        rf'\A(?:(?:"{_QUOTED_TEXT}"[^,]*+|{_UNQUOTED_FIELD}),)*+"{_QUOTED_TEXT}\z'
    )
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_inside)


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_missing(text: Column) -> Column:
    """Replace values in `NULL_MARKERS` with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def is_whole_number(text: Column) -> Column:
    """Check whether a string is an optionally signed integer of at most 18 digits, so it fits in a bigint."""
    return text.rlike(_INTEGER)


def is_number(text: Column) -> Column:
    """Check whether a string is ASCII digits with an optional sign, fraction and exponent."""
    return text.rlike(_NUMBER)


def is_loose_number(text: Column) -> Column:
    """Like `is_number`, but also accept surrounding spaces, `.5`, `5.` and infinities. `1D` is rejected."""
    return text.rlike(_LOOSE_NUMBER)
