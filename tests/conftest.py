from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from partyframe.session import build_session, session_settings

pytest.register_assert_rewrite("tests.support", "tests.brute_force")

# Limit the number of examples, since each runs at least one Spark job.
settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Retry failed tasks once to mimic a cluster.
    session = build_session(
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with DST and a half-hour offset to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Keep small shuffles spread across multiple tasks, as large ones would be.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def shuffles_only(spark):
    """Disable automatic broadcast joins and shuffle partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the test tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_root) -> Path:
    """Return a dataset directory: the standard tables or, if available, a variant with many nulls and duplicates."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.exists():
        pytest.skip("TEST_DATA_DIR has no odd copy of the tables")
    return dataset_dir
