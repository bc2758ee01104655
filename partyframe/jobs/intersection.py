"""Job that computes the key intersection across parties."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from partyframe.jobs.config import JobConfig, validate_names
from partyframe.jobs.tables import deliver_tables, open_input, output_format, row_orders
from partyframe.operators.intersection import (
    intersect,
    key_sort_columns,
    profile_key_quality,
)
from partyframe.operators.parties import Party
from partyframe.session import run_concurrently, map_concurrently
from partyframe.sources.csv_files import with_inferred_types
from partyframe.sources.delivery import OutputCommitter

# Keys are compared in plaintext. A requested protocol is accepted, but the result always reports this one.
PROTOCOL = "PLAINTEXT"


def run_intersection(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Write each receiving party's own rows, filtered to the keys present in all parties.

    Requires `keys`, `input_paths` and `output_paths` for each party. Output is written only for the
    `receiver`, or for all parties if no receiver is specified or `broadcast_result` is set. `sort`
    orders rows by key across all output files. `precheck_input` fails the job if any party has null
    or duplicate keys.
    """
    config.require_same_parties("keys", "input_paths", "output_paths")
    keys = {
        party: validate_names(f"keys of {party}", names)
        for party, names in config.per_party("keys").items()
    }
    inputs = config.paths("input_paths")
    outputs = config.paths("output_paths")
    file_format = output_format(config)
    requested_receiver = config.optional("receiver")
    receiver = requested_receiver or next(iter(keys))
    if receiver not in list(keys):
        raise ValueError(
            f"receiver {receiver!r} is not one of the parties {list(keys)}"
        )
    receivers = (
        [receiver]
        if requested_receiver and not config.flag("broadcast_result")
        else list(keys)
    )

    tables = map_concurrently(
        spark, keys, partial(open_input, spark, config, "input_paths")
    )

    def read_party(name: str) -> Party:
        order_column = row_orders(config, "keys").get(name)
        return Party(
            with_inferred_types(tables[name].frame, [order_column]),
            keys[name],
            order_column,
        )

    parties = map_concurrently(spark, keys, read_party)
    if config.flag("precheck_input"):
        failed_checks = (
            profile_key_quality(parties)
            .filter("not passed")
            .select("party", "null_keys", "repeated_keys")
            .collect()
        )
        if failed_checks:
            raise ValueError(
                f"the input check failed: {[row.asDict() for row in failed_checks]}"
            )

    matched_dfs = map_concurrently(spark, receivers, partial(intersect, parties))
    if config.flag("sort"):
        matched_dfs = {
            party: df.orderBy(*key_sort_columns(parties, party))
            for party, df in matched_dfs.items()
        }
    with OutputCommitter(spark, inputs.values()) as committer:
        write_outputs = partial(
            deliver_tables, committer, matched_dfs, outputs, file_format
        )
        output_counts, *input_counts = run_concurrently(
            spark, [write_outputs, *[table.count for table in tables.values()]]
        )
    return {
        "intersection_count": output_counts[receiver],
        "output_paths": {party: outputs[party] for party in receivers},
        "psi_protocol": PROTOCOL,
        "reports": [
            {
                "party": party,
                "original_count": input_count,
                "intersection_count": output_counts.get(party, -1),
            }
            for party, input_count in zip(parties, input_counts)
        ],
        "receiver": receiver,
        "parties": list(parties),
    }
