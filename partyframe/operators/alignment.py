"""Join several parties' columns into one wide table and split it back by party."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partyframe.functions.columns import (
    column,
    to_columns,
    require_columns,
    select_columns,
)
from partyframe.operators.parties import Party, check_keys, key_types_differ
from partyframe.plans.ordering import sort_with_row_index
from partyframe.sources.file_order import FILE_ORDER

POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class JointTable:
    """A wide table with one row per entity that tracks which party owns each column.

    `layouts` lists each party's columns in their original order, including join keys, and maps the
    party's column names to those in `frame`. The names differ only for join keys.
    """

    frame: DataFrame
    keys: Sequence[str]
    layouts: Mapping[str, Mapping[str, str]]

    @property
    def owners(self) -> dict[str, str]:
        """The party that owns each non-key column."""
        return {
            name: party
            for party, layout in self.layouts.items()
            for name in layout.values()
            if name not in self.keys
        }

    def select(self, columns: Collection[str]) -> JointTable:
        """Return a table with only the given columns and the join keys."""
        require_columns(self.frame, columns)
        selected = {*self.keys, *columns}
        layouts = {
            party: {
                source_name: joint_name
                for source_name, joint_name in layout.items()
                if joint_name in selected
            }
            for party, layout in self.layouts.items()
        }
        frame = select_columns(
            self.frame, [name for name in self.frame.columns if name in selected]
        )
        return JointTable(frame, self.keys, layouts)

    def part(
        self,
        party: str,
        transform: Callable[[DataFrame], DataFrame] = lambda frame: frame,
    ) -> DataFrame:
        """Return the join keys and the columns owned by one party.

        `transform` is applied before the party's original key names are restored.
        """
        layout = self._layout(party)
        party_frame = transform(select_columns(self.frame, layout.values()))
        source_names = {
            joint_name: source_name for source_name, joint_name in layout.items()
        }
        return party_frame.toDF(
            *[source_names.get(name, name) for name in party_frame.columns]
        )

    def apply(
        self, party: str, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
    ) -> JointTable:
        """Apply a pandas function to batches of one party's columns.

        The function never receives another party's columns. It must return one row per input row,
        in the same order, matching `schema`. Output columns replace the party's columns of the
        same name or are appended. All other columns bypass pandas, so they are preserved exactly.
        """
        layout = dict(self._layout(party))
        udf_schema = StructType.fromDDL(schema)
        existing_names = {*self.frame.columns, *layout}
        conflicts = [
            name
            for name in udf_schema.names
            if name in existing_names and self.owners.get(name) != party
        ]
        if conflicts:
            raise ValueError(
                f"{party} may not change keys or other parties' columns: {conflicts}"
            )
        merged_schema = StructType(
            list(
                {
                    field.name: field for field in [*self.frame.schema, *udf_schema]
                }.values()
            )
        )
        arrow_schema = to_arrow_schema(udf_schema)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                result_pdf = func(
                    batch.select(list(layout.values()))
                    .rename_columns(list(layout))
                    .to_pandas()
                )
                if len(result_pdf) != len(batch):
                    raise ValueError(
                        f"the function returned {len(result_pdf)} rows for {len(batch)}"
                    )
                result_batch = pa.RecordBatch.from_pandas(
                    result_pdf, arrow_schema, preserve_index=False
                )
                arrays = [
                    (result_batch if name in arrow_schema.names else batch).column(name)
                    for name in merged_schema.names
                ]
                yield pa.RecordBatch.from_arrays(arrays, merged_schema.names)

        layouts = {
            **self.layouts,
            party: layout | {name: name for name in udf_schema.names},
        }
        return replace(
            self,
            frame=self.frame.mapInArrow(process_batches, merged_schema),
            layouts=layouts,
        )

    def _layout(self, party: str) -> Mapping[str, str]:
        if party not in self.layouts:
            raise ValueError(
                f"{party!r} is not one of the parties {list(self.layouts)}"
            )
        return self.layouts[party]


def align_parties(parties: Mapping[str, Party]) -> JointTable:
    """Join the parties' tables into a `JointTable`.

    With join keys, each table is deduplicated to its first row per key and then inner joined; null
    keys never match. Without keys, rows are joined by position. With a single party, all rows are
    retained.
    """
    if not parties:
        raise ValueError("there are no parties")
    first_party = next(iter(parties.values()))
    has_no_keys = not any(party.keys for party in parties.values())
    by_position = has_no_keys and (len(parties) > 1 or first_party.order == FILE_ORDER)
    if len(parties) > 1 and not by_position:
        check_keys(parties)
    join_keys = [POSITION_COLUMN] if by_position else list(first_party.keys)
    require_unique_columns(
        [
            *join_keys,
            *(name for party in parties.values() for name in _non_key_columns(party)),
        ]
    )

    if by_position:
        sides = _add_row_positions(parties)
    elif len(parties) == 1:
        sides = [first_party.frame]
    else:
        sides = [
            _deduplicate_by_key(party, join_keys, key_types_differ(parties))
            for party in parties.values()
        ]
    frame = reduce(
        lambda left, right: left.join(right, join_keys),
        [side.drop(FILE_ORDER) for side in sides],
    )
    return JointTable(
        frame,
        join_keys,
        {name: _layout(party, join_keys) for name, party in parties.items()},
    )


def require_unique_columns(names: Iterable[str]) -> None:
    """Raise a ValueError if a joint table's column names contain duplicates."""
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"parties may share no column but the key, yet they share {duplicates}"
        )


def _non_key_columns(party: Party) -> list[str]:
    return [
        name
        for name in party.frame.columns
        if name not in party.keys and name != FILE_ORDER
    ]


def _layout(party: Party, join_keys: list[str]) -> dict[str, str]:
    layout = {name: name for name in party.frame.columns if name != FILE_ORDER}
    return layout | dict(zip(party.keys or join_keys, join_keys))


def _deduplicate_by_key(
    party: Party, join_keys: list[str], cast_to_string: bool
) -> DataFrame:
    return party.first_rows().select(
        *party.key_values(join_keys, cast_to_string),
        *to_columns(_non_key_columns(party)),
    )


def _add_row_positions(parties: Mapping[str, Party]) -> list[DataFrame]:
    if not all(party.order for party in parties.values()):
        raise ValueError("parties without keys need a column that orders their rows")
    indexed = {
        name: sort_with_row_index(party.frame, [column(party.order)], POSITION_COLUMN)
        for name, party in parties.items()
    }
    row_counts = {name: frame.count() for name, frame in indexed.items()}
    if len(set(row_counts.values())) > 1:
        raise ValueError(
            f"parties without keys must have equally many rows: {row_counts}"
        )
    return list(indexed.values())
