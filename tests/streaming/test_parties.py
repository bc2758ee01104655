import pytest

from partyframe.models.linear import LinearModel
from partyframe.operators.parties import Party
from partyframe.plans import joins
from partyframe.streaming.parties import streaming_intersection, streaming_scorer
from partyframe.streaming.runtime import read_stream
from tests.support import NAN, append_stream_files, assert_rows, table

SCHEMA = "key string, x double"


def make_streaming_party(spark, folder):
    return Party(read_stream(spark, str(folder), SCHEMA), ["key"])


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, joins.MAX_BROADCAST_BYTES],
    ids=["large batches", "small batches"],
)
def test_rows_are_matched_exactly_once_regardless_of_arrival_order(
    spark, tmp_path, run_in_steps, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    batches = [
        {
            "own": ["together", "soon", "late", "late", "never", None],
            "other": ["together", "early", "early", None],
        },
        {"own": ["soon", "early"], "other": ["soon", "together"]},
        {"own": ["early"], "other": ["late", "soon"]},
    ]

    def write_batches():
        for step, keys_by_side in enumerate(batches):
            for side, keys in keys_by_side.items():
                append_stream_files(
                    table(spark, SCHEMA, [(key, step) for key in keys]),
                    str(tmp_path / side),
                )
            yield

    def create_job():
        left, right = (
            make_streaming_party(spark, tmp_path / side) for side in ("own", "other")
        )
        return streaming_intersection(left, right, str(tmp_path / "job"))

    left_rows = [
        (key, float(step))
        for step, keys_by_side in enumerate(batches)
        for key in keys_by_side["own"]
    ]
    matched_df = run_in_steps(write_batches(), create_job, "matched").read("matched")
    assert_rows(matched_df, [row for row in left_rows if row[0] not in ("never", None)])
    unmatched_df = spark.read.parquet(
        str(tmp_path / "job" / "waiting" / "_snapshots" / "snapshot_id=1")
    )
    assert_rows(unmatched_df.select("row.key"), [("late",), ("late",), ("never",)])


def test_streaming_scorer_uses_first_static_row_per_key(spark, tmp_path, run_in_steps):
    static = Party(
        table(
            spark, "row int, uid string, y int", [(2, "a", 9), (1, "a", 1), (3, "b", 2)]
        ),
        ["uid"],
        "row",
    )
    model = LinearModel(["y", "x"], [10.0, 1.0], 0.5, "linear")
    batches = [
        [("a", 1.0), ("unknown", 1.0)],
        [("a", 1.0), ("b", NAN), (None, 1.0)],
        [("b", 3.0)],
    ]
    batch_writes = (
        table(spark, SCHEMA, rows).write.parquet(str(tmp_path / "rows"), "append")
        for rows in batches
    )

    def create_job():
        return streaming_scorer(
            make_streaming_party(spark, tmp_path / "rows"),
            static,
            model,
            ["key"],
            str(tmp_path / "job"),
        )

    predictions = run_in_steps(batch_writes, create_job, "predictions").read(
        "predictions"
    )
    assert_rows(predictions, [("a", 11.5), ("a", 11.5), ("b", None), ("b", 23.5)])
