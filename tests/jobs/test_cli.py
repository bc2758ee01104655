import io
import json
from pathlib import Path

import pytest

from partyframe.cli import main
from partyframe.jobs.catalog import JOBS
from partyframe.queries.catalog import QUERIES
from tests.support import read_csv_folder

EXAMPLES = Path(__file__).parents[2] / "examples"


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command on the test session and returns its exit code and parsed JSON lines."""

    def run(*arguments):
        exit_code = main(list(map(str, arguments)))
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run


@pytest.fixture
def example(tmp_path, party_files):
    def copy_example(name):
        (tmp_path / name).write_text(
            (EXAMPLES / name).read_text().replace("demo/", f"{tmp_path}/")
        )
        return tmp_path / name

    return copy_example


def test_run_continues_after_failure_and_listener_receives_both_results(
    command, example, tmp_path, monkeypatch
):
    monkeypatch.setattr("sys.stdin", io.StringIO('{"execution_id": "faulty"}'))
    exit_code, results = command(
        "run", "-", example("intersect.json"), "--folder", tmp_path / "service"
    )
    assert exit_code == 1 and [result["status"] for result in results] == [
        "failure",
        "success",
    ]
    listener_result = command(
        "listen",
        "latest",
        tmp_path / "service" / "events",
        "--folder",
        tmp_path / "listener",
    )
    assert listener_result == (0, [{"latest": 2}])


def test_example_chain_trains_model_with_high_auc(command, example, tmp_path):
    exit_code, (state,) = command(
        "chain", example("train_and_evaluate.json"), "--folder", tmp_path / "service"
    )
    assert (
        exit_code == 0 and state["tasks"]["evaluate"]["result"]["metrics"]["auc"] > 0.95
    )
    assert command("chain-status", "risk-model", "--folder", tmp_path / "service") == (
        0,
        [state],
    )
    assert command("chain-cancel", "risk-model", "--folder", tmp_path / "service") == (
        2,
        [],
    )


def test_query_writes_result(command, data_root, tmp_path):
    output_args = ("--output", tmp_path / "out", "--format", "csv")
    assert command("query", "psi_precheck", data_root / "sf0.001", *output_args)[0] == 0
    assert [row["party"] for row in read_csv_folder(tmp_path / "out")] == [
        "party_a",
        "party_b",
        "party_c",
    ]


@pytest.mark.parametrize(
    "arguments",
    [["run", "absent.json"], ["listen", "jobs", "."], ["listen", "log", "absent"]],
)
def test_rejects_invalid_command(command, tmp_path, arguments):
    assert command(*arguments, "--folder", tmp_path) == (2, [])


def test_describe_lists_all_jobs_and_queries(capsys):
    assert main(["describe"]) == 0
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_names >= {*JOBS, *QUERIES} and len(JOBS) == 17
    assert (
        main(["describe", "psi"]) == 0 and "precheck_input" in capsys.readouterr().out
    )
