"""Party datasets and the rules for comparing join keys across parties."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from partyframe.functions.columns import column, to_columns, quoted, require_columns
from partyframe.plans.joins import first_row_per_key


@dataclass(frozen=True)
class Party:
    """A party's DataFrame, its join key columns and an optional sort column."""

    frame: DataFrame
    keys: Sequence[str] = ()
    order: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.keys, str):
            raise ValueError(
                f"keys must be a list of column names, not the text {self.keys!r}"
            )
        require_columns(self.frame, [*self.keys, *filter(None, [self.order])])

    def keyed(self) -> DataFrame:
        """Drop rows with a null in any key column, since they can never match."""
        return self.frame.filter(all_not_null_sql(self.keys))

    def first_rows(self) -> DataFrame:
        """Deduplicate by key, keeping the first row sorted by `order`, or by all columns if it is unset."""
        sort_columns = to_columns([self.order] if self.order else self.frame.columns)
        return first_row_per_key(self.keyed(), self.keys, sort_columns)

    def key_values(self, aliases: Sequence[str], cast_to_string: bool) -> list[Column]:
        """Return the key columns with the given aliases, optionally cast to string."""
        key_columns = [
            column(key).cast("string") if cast_to_string else column(key)
            for key in self.keys
        ]
        return [
            key_col.alias(alias)
            for key_col, alias in zip(key_columns, aliases, strict=True)
        ]


def all_not_null_sql(keys: Sequence[str]) -> str:
    """Build a SQL predicate that is true when all the given columns are non-null."""
    return " and ".join(f"{quoted(key)} is not null" for key in keys)


def check_keys(parties: Mapping[str, Party]) -> None:
    """Validate that there are at least two parties, all with the same nonzero number of key columns."""
    if len(parties) < 2:
        raise ValueError("matching needs at least two parties")
    key_lengths = {name: len(party.keys) for name, party in parties.items()}
    if not all(key_lengths.values()) or len(set(key_lengths.values())) > 1:
        raise ValueError(
            f"all parties need the same number of key columns, at least one: {key_lengths}"
        )


def key_types_differ(parties: Mapping[str, Party]) -> bool:
    """Return whether key types differ and need string comparison. Spark's implicit cast would match `007` to 7."""
    return (
        len(
            {
                tuple(party.frame.schema[key].dataType for key in party.keys)
                for party in parties.values()
            }
        )
        > 1
    )
