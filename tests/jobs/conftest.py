import random

import pytest

from partyframe.jobs.runner import RequestRunner
from tests.support import write_csv_file


@pytest.fixture
def party_files(tmp_path):
    """Write two CSV files of synthetic customers: ids 000 to 079 for the bank and 020 to 099 for the shop."""
    rng = random.Random(6)
    risks = [round(rng.gauss(0, 1), 3) for _ in range(100)]
    bank_rows = [
        (
            f"{n:03}",
            risks[n],
            "NA" if n % 10 == 0 else 20 + n,
            ["Rome", "rome", ""][n % 3],
        )
        for n in range(80)
    ]
    shop_rows = [
        (f"{n:03}", round(rng.random(), 2), f'1.50 "net",\nno. {n}', int(risks[n] > 0))
        for n in range(20, 100)
    ]
    rng.shuffle(shop_rows)
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    return {
        "bank": write_csv_file(
            input_dir / "bank.csv", ["id", "risk", "age", "city"], bank_rows
        ),
        "shop": write_csv_file(
            input_dir / "shop.csv", ["id", "visits", "note", "label"], shop_rows
        ),
    }


@pytest.fixture
def outputs(tmp_path):
    """Return a function mapping a step name to per-party output paths, in directories that do not exist yet."""
    return lambda step: {
        party: str(tmp_path / party / step) for party in ("bank", "shop")
    }


@pytest.fixture
def intersection(party_files, outputs):
    keys = {"bank": ["id"], "shop": ["id"]}
    return {
        "task_type": "psi",
        "keys": keys,
        "input_paths": party_files,
        "output_paths": outputs("common"),
    }


@pytest.fixture
def runner(spark, tmp_path):
    return RequestRunner(spark, str(tmp_path / "service"), retry_delay=0)
