"""Shared job helpers for reading and writing party tables.

All multi-party jobs support these optional settings:

- `keys`: the join key columns, as one list for all parties or one list per party. Defaults to the
  columns common to all parties. If there are none, rows are joined by position.
- `row_order`: the ordering column for some or all parties. It determines which row comes first
  among rows with the same key. Defaults to file order.
- `output_format`: `csv` (the default) or `parquet`.
- `quarantine`: a directory for malformed CSV records, for some or all parties. The job skips these
  records and reports their count. Malformed input fails the job if its party has no such directory.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from partyframe.functions.columns import require_columns
from partyframe.jobs.config import JobConfig, validate_names
from partyframe.operators.alignment import POSITION_COLUMN, JointTable, align_parties
from partyframe.operators.parties import Party
from partyframe.plans.storage import cached
from partyframe.session import map_concurrently
from partyframe.sources.csv_files import nullify_missing_markers, with_inferred_types
from partyframe.sources.delivery import OutputCommitter
from partyframe.sources.file_order import FILE_ORDER
from partyframe.sources.tables import (
    LoadedTable,
    validate_table_format,
    load_table,
    write_table,
)

_log = logging.getLogger(__name__)


def open_input(
    spark: SparkSession,
    config: JobConfig,
    field: str,
    party: str,
    ordered: bool = False,
) -> LoadedTable:
    """Load a party's table from the path configured in `field`.

    If the party has a quarantine directory, malformed records are written to `<quarantine>/<field>`.
    """
    path = config.paths(field)[party]
    quarantine_dirs = config.paths("quarantine") if config.has("quarantine") else {}

    def quarantine_records(malformed_df: DataFrame) -> int:
        with OutputCommitter(spark, [path]) as committer:
            malformed_count = write_table(
                malformed_df,
                committer.draft(f"{quarantine_dirs[party]}/{field}"),
                "parquet",
            )
        config.quarantined[party] += malformed_count
        return malformed_count

    return load_table(
        spark, path, ordered, quarantine_records if party in quarantine_dirs else None
    )


def read_joint_table(
    spark: SparkSession,
    config: JobConfig,
    field: str,
    columns: Collection[str] | None,
    keep_order: bool = False,
    as_categories: bool = False,
) -> JointTable:
    """Read and align the tables configured in `field`, inferring types for `columns` (None means all).

    Set `keep_order` for jobs that write rows, since row order must be preserved when there are no keys.
    With `as_categories`, any of `columns` read from CSV skip type inference and remain strings.
    """
    if field in config.aligned:
        require_columns(config.aligned[field].frame, columns or ())
        return config.aligned[field]
    paths = config.paths(field)
    needs_order = len(paths) > 1 or (keep_order and not config.has("keys"))
    order_columns = dict.fromkeys(
        paths, FILE_ORDER if needs_order else None
    ) | row_orders(config, field)
    tables = map_concurrently(
        spark,
        paths,
        lambda party: open_input(
            spark, config, field, party, order_columns[party] == FILE_ORDER
        ),
    )
    party_dfs = {party: table.frame for party, table in tables.items()}
    join_keys = _keys(config, field, party_dfs)

    def build_party(name: str) -> Party:
        value_columns = set(
            party_dfs[name].columns if columns is None else columns
        ) - set(join_keys[name])
        categorical_columns = (
            value_columns - {order_columns[name]} if as_categories else set()
        )
        typed_df = with_inferred_types(
            party_dfs[name],
            {*value_columns, order_columns[name]}
            - {*join_keys[name], *categorical_columns},
        )
        return Party(
            nullify_missing_markers(typed_df, categorical_columns),
            join_keys[name],
            order_columns[name],
        )

    joint = align_parties(map_concurrently(spark, party_dfs, build_party))
    require_columns(joint.frame, columns or ())
    return joint


def row_orders(config: JobConfig, field: str) -> dict[str, str]:
    """Return the `row_order` mapping, validating that it only references parties listed in `field`."""
    order_columns = config.mapping("row_order")
    if unknown_parties := sorted(set(order_columns) - set(config.per_party(field))):
        raise ValueError(
            f"row_order names {unknown_parties}, which are not parties of {field}"
        )
    return dict(order_columns)


def identifying_columns(config: JobConfig, joint: JointTable) -> set[str]:
    """Return the join key and row order columns, which jobs exclude from their default column selection."""
    return {*joint.keys, *config.mapping("row_order").values()}


def materialize_if_needed(
    joint: JointTable, df: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches `df`, derived from `joint`, if there are multiple parties.

    This avoids recomputing the join each time `df` is scanned.
    """
    return cached(df) if len(joint.layouts) > 1 else nullcontext(df)


def output_format(config: JobConfig) -> str:
    """Return the validated output table format, defaulting to CSV."""
    return validate_table_format(config.optional("output_format", default="csv"))


def deliver_tables(
    delivery: OutputCommitter,
    tables: Mapping[str, DataFrame],
    paths: Mapping[str, str],
    file_format: str = "csv",
) -> dict[str, int]:
    """Write the parties' tables to their staging paths concurrently and return the row count per party."""
    staging_paths = {party: delivery.draft(paths[party]) for party in tables}

    def write_party_table(party: str) -> int:
        df = tables[party]
        output_df = (
            df.orderBy(POSITION_COLUMN).drop(POSITION_COLUMN)
            if POSITION_COLUMN in df.columns
            else df
        )
        return write_table(output_df, staging_paths[party], file_format)

    return map_concurrently(delivery.spark, tables, write_party_table)


def write_party_tables(
    joint: JointTable, paths: Mapping[str, str], file_format: str = "csv"
) -> dict[str, int]:
    """Split a joint table by party, write each party's keys and own columns, and return the row counts."""
    with materialize_if_needed(joint, joint.frame), OutputCommitter(
        joint.frame.sparkSession
    ) as committer:
        return deliver_tables(
            committer, {party: joint.part(party) for party in paths}, paths, file_format
        )


def _keys(
    config: JobConfig, field: str, party_dfs: Mapping[str, DataFrame]
) -> dict[str, list[str]]:
    configured_keys = config.optional("keys")
    if isinstance(configured_keys, Mapping):
        config.require_same_parties("keys", field)
        return {
            party: validate_names(f"keys of {party}", names)
            for party, names in configured_keys.items()
        }
    if configured_keys is not None:
        return dict.fromkeys(party_dfs, config.names("keys"))
    first_columns, *other_columns = [
        df.drop(FILE_ORDER).columns for df in party_dfs.values()
    ]
    common_columns = [
        name
        for name in first_columns
        if other_columns and all(name in columns for columns in other_columns)
    ]
    if other_columns:
        _log.info(
            "no keys are given, so the rows of %s are matched by %s",
            field,
            common_columns or "position",
        )
    return dict.fromkeys(party_dfs, common_columns)
