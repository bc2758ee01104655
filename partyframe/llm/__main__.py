"""Run a corpus query over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from partyframe.llm import queries
from partyframe.session import build_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.archived_captures,
        queries.quality_verdicts,
        queries.document_licenses,
        queries.exact_duplicate_groups,
        queries.near_duplicate_components,
        queries.texts_without_repeated_chunks,
        queries.temperature_mixture,
        queries.shard_assignments,
        queries.piece_ids,
        queries.token_store_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m partyframe.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:31}{query.__doc__}" for name, query in _QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=_QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and pages.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    _QUERIES[args.query](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
