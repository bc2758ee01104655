"""A character-by-character CSV parser used as a test oracle for the parallel reader."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

from tests.support import database


def parse_records(content: str) -> Iterator[list[str | None] | None]:
    """Yield each record's fields, or None if its quoting is malformed. Unquoted empty fields become None."""
    content = content.removeprefix("\N{BYTE ORDER MARK}")
    fields = []
    text = ""
    state = "start"
    is_malformed = False
    for index, character in enumerate(content):
        if state == "quoted":
            text, state = (
                (text, "closed") if character == '"' else (text + character, state)
            )
        elif character == '"' and state != "bare":
            text = text + '"' * (state == "closed")
            state = "quoted"
        elif character in ",\n":
            fields.append(None if state == "start" else text)
            text, state = "", "start"
            if character == "\n":
                if fields != [None]:
                    yield None if is_malformed else fields
                fields, is_malformed = [], False
        elif content[index : index + 2] != "\r\n":
            text, state, is_malformed = (
                text + character,
                "bare",
                is_malformed or state == "closed",
            )
    if state == "quoted":
        yield None


def read_typed_records(
    dataset_dir: Path, file_name: str, schema: Mapping[str, str]
) -> Iterator[tuple[dict, str | None]]:
    """Yield the typed values and parse error, if any, for each record of a file in `party_lines`."""
    lines = database(dataset_dir).sql(
        f"select line_text from party_lines where file_name = '{file_name}' order by line_id"
    )
    header, *records = parse_records(
        "".join(f"{line}\n" for (line,) in lines.fetchall())
    )
    for fields in records:
        if fields is None or len(fields) != len(header):
            yield dict.fromkeys(schema), "shape"
            continue
        raw_values = {
            name: None if text in ("", "NA", "NaN", "null") else text
            for name, text in zip(header, fields)
        }
        numeric_fields = {
            name: raw_values[name]
            for name, dtype in schema.items()
            if dtype == "double" and raw_values[name]
        }
        if all(
            re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text)
            for text in numeric_fields.values()
        ):
            yield raw_values | {
                name: float(text) for name, text in numeric_fields.items()
            }, None
        else:
            yield dict.fromkeys(schema), "number"
