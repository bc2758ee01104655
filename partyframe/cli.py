"""Command-line interface for running requests, chains, queries and status message streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from partyframe.jobs.catalog import JOBS
from partyframe.jobs.chains import cancel_chain, chain_status, run_chain
from partyframe.jobs.runner import RequestRunner
from partyframe.queries.catalog import QUERIES
from partyframe.session import build_session
from partyframe.sources.delivery import OutputCommitter
from partyframe.sources.files import to_json
from partyframe.sources.tables import TABLE_FORMATS, read_table, write_table
from partyframe.streaming import listeners, status

SUCCEEDED, JOB_FAILED, REFUSED = 0, 1, 2

_STREAM_JOBS = {
    "parse": status.message_sorter,
    "dedupe": status.event_deduplicator,
    "log": status.status_logger,
    "latest": status.status_tracker,
    "delivery": status.delivery_monitor,
    "silence": status.silence_monitor,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if a job failed, or 2 if the command was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("partyframe").setLevel(options.log_level)
    try:
        return options.command(options)
    except (ValueError, OSError, AnalysisException) as error:
        print(f"partyframe: {error}", file=sys.stderr)
        return REFUSED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="partyframe", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int], has_state: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if has_state:
            subparser.add_argument(
                "--folder", required=True, help="where results and state are kept"
            )
        return subparser

    add_command("describe", _describe, has_state=False).add_argument(
        "name", nargs="?", help="a task_type or a query"
    )

    run_parser = add_command("run", _run_requests)
    chain_parser = add_command("chain", _run_chain)
    run_parser.add_argument(
        "requests", nargs="+", help="JSON files, or - for standard input"
    )
    chain_parser.add_argument("chain", help="a JSON file, or - for standard input")
    for subparser in (run_parser, chain_parser):
        subparser.add_argument(
            "--time-limit",
            type=float,
            default=RequestRunner.time_limit,
            help="seconds per job",
        )
    add_command("chain-status", _show_chain_status).add_argument("chain_id")
    add_command("chain-cancel", _cancel_chain).add_argument("chain_id")

    query_parser = add_command("query", _run_query, has_state=False)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="`describe` lists them"
    )
    query_parser.add_argument("data_dir", help="the folder of Parquet tables")
    query_parser.add_argument(
        "--output",
        help="where to write the result; without it, the first rows are shown",
    )
    query_parser.add_argument("--format", default="parquet", choices=TABLE_FORMATS)

    listen_parser = add_command("listen", _run_stream_job)
    listen_parser.add_argument("job", choices=[*_STREAM_JOBS, "jobs", "chains"])
    listen_parser.add_argument(
        "messages", help="the folder in which status messages arrive"
    )
    listen_parser.add_argument(
        "--format", default="json", choices=status.MESSAGE_FORMATS
    )
    listen_parser.add_argument(
        "--interval", help="such as '10 seconds'; without it, stop once caught up"
    )
    listen_parser.add_argument("--job-table", help="needed by the jobs listener")
    listen_parser.add_argument("--chain-table", help="needed by the chains listener")
    listen_parser.add_argument("--task-table", help="needed by the chains listener")
    return parser


def _describe(options: argparse.Namespace) -> int:
    """List the jobs and built-in queries, or show the documentation for one."""
    if options.name is None:
        for heading, registry in (("Jobs, by task_type:", JOBS), ("Queries:", QUERIES)):
            print(heading)
            for name, func in registry.items():
                print(f"  {name:30} {inspect.getdoc(func).splitlines()[0]}")
    elif func := (JOBS | QUERIES).get(options.name):
        print(inspect.getdoc(func), inspect.getdoc(inspect.getmodule(func)), sep="\n\n")
    else:
        raise ValueError(f"there is no job or query {options.name!r}")
    return SUCCEEDED


def _run_requests(options: argparse.Namespace) -> int:
    """Run JSON requests sequentially and print each outcome."""
    requests = [_read_text(source) for source in options.requests]
    runner = RequestRunner(
        _get_or_create_session(options), options.folder, options.time_limit
    )
    exit_code = SUCCEEDED
    for request in requests:
        outcome = runner.run(request)
        print(to_json(outcome), flush=True)
        if outcome["status"] != "success":
            exit_code = JOB_FAILED
    return exit_code


def _run_chain(options: argparse.Namespace) -> int:
    """Run or resume a chain of dependent jobs, and print its state."""
    chain = json.loads(_read_text(options.chain))
    state = run_chain(
        RequestRunner(
            _get_or_create_session(options), options.folder, options.time_limit
        ),
        chain,
    )
    print(to_json(state))
    return SUCCEEDED if state["status"] == "SUCCESS" else JOB_FAILED


def _show_chain_status(options: argparse.Namespace) -> int:
    """Print the persisted state of a chain."""
    print(
        to_json(
            chain_status(
                RequestRunner(_get_or_create_session(options), options.folder),
                options.chain_id,
            )
        )
    )
    return SUCCEEDED


def _cancel_chain(options: argparse.Namespace) -> int:
    """Prevent a running chain from scheduling further tasks."""
    cancel_chain(
        RequestRunner(_get_or_create_session(options), options.folder), options.chain_id
    )
    return SUCCEEDED


def _run_query(options: argparse.Namespace) -> int:
    """Run a built-in query against a directory of tables."""
    spark = _get_or_create_session(options)
    result_df = QUERIES[options.name](spark, options.data_dir)
    if options.output is None:
        result_df.show(truncate=40)
        return SUCCEEDED
    with OutputCommitter(spark, [f"{options.data_dir}/*"]) as committer:
        record_count = write_table(
            result_df, committer.draft(options.output), options.format
        )
    print(to_json({"output_path": options.output, "records": record_count}))
    return SUCCEEDED


def _run_stream_job(options: argparse.Namespace) -> int:
    """Run a streaming job over status messages and print its tables' row counts when it stops."""
    spark = _get_or_create_session(options)

    def read_required_table(option: str) -> DataFrame:
        path = getattr(options, option)
        if not path:
            raise ValueError(
                f"the {options.job} listener needs --{option.replace('_', '-')}"
            )
        return read_table(spark, path)

    messages = status.read_messages(spark, options.messages, options.format)
    if options.job == "jobs":
        job = listeners.job_listener(
            messages, read_required_table("job_table"), options.folder
        )
    elif options.job == "chains":
        job = listeners.chain_listener(
            messages,
            read_required_table("chain_table"),
            read_required_table("task_table"),
            options.folder,
        )
    else:
        job = _STREAM_JOBS[options.job](messages, options.folder)
    job.start(options.interval).awaitTermination()
    print(to_json({name: job.read(name).count() for name in job.tables}))
    return SUCCEEDED


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    if invalid_settings := [setting for setting in options.conf if "=" not in setting]:
        raise ValueError(f"--conf takes NAME=VALUE, not {invalid_settings}")
    settings = dict(setting.split("=", 1) for setting in options.conf)
    return SparkSession.getActiveSession() or build_session(options.master, settings)


def _read_text(source: str) -> str:
    return (
        sys.stdin.read() if source == "-" else Path(source).read_text(encoding="utf-8")
    )
