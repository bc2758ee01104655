import threading

import pytest
from pyspark.sql import SparkSession

from partyframe.session import (
    create_child_session,
    run_concurrently,
    map_concurrently,
    local_frame,
    session_settings,
)

CONF_KEY = "spark.sql.files.maxPartitionBytes"


def test_overlapping_contexts_restore_config_after_last_exit(spark):
    first_context, second_context = (
        session_settings(spark, {CONF_KEY: "1234"}) for _ in range(2)
    )
    original_value = spark.conf.get(CONF_KEY)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(CONF_KEY) == "1234"
    assert spark.conf.get(CONF_KEY) == original_value


def test_child_session_inherits_builder_only_config(spark):
    assert SparkSession.builder.config("spark.task.cpus", "1").getOrCreate() is spark
    child_session = create_child_session(spark, {CONF_KEY: "1234"})
    assert (
        child_session.conf.get("spark.task.cpus"),
        child_session.conf.get(CONF_KEY),
    ) == ("1", "1234")
    assert (
        spark.conf.get(CONF_KEY) != "1234"
        and SparkSession.builder.getOrCreate() is spark
    )


def test_actions_run_concurrently_and_preserve_input_order(spark):
    barrier = threading.Barrier(3, timeout=30)

    def count_rows(n_rows):
        barrier.wait()
        return spark.range(n_rows).count()

    assert list(map_concurrently(spark, [3, 1, 2], count_rows).items()) == [
        (3, 3),
        (1, 1),
        (2, 2),
    ]


def test_exception_is_raised_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(4).count())]
        )
    assert counts == [4]


def test_empty_local_frame_preserves_schema(spark):
    assert local_frame(spark, [], "a int, b array<string>").dtypes == [
        ("a", "int"),
        ("b", "array<string>"),
    ]
