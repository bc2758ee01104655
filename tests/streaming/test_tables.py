import pytest

from partyframe.streaming import tables
from partyframe.streaming.tables import KeyedTable
from tests.support import assert_rows, get_physical_plan, table

SCHEMA = "key string, value int"
BATCHES = [
    [("a", 1), (None, 1)],
    [],
    [("a", 3), ("c", 3)],
    [(None, 4), ("c", 4)],
    [("c", 5)],
]


@pytest.fixture
def stored(spark, tmp_path, monkeypatch):
    """Return a keyed table with each batch ID upserted twice and a snapshot after the third batch."""
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 3)
    initial_df = table(spark, SCHEMA, [("a", 0), ("b", 0)])
    keyed_table = KeyedTable(str(tmp_path), initial_df, ["key"])
    keyed_table.start_from(initial_df)
    for batch_id, rows in enumerate(BATCHES):
        keyed_table.upsert(table(spark, SCHEMA, rows), batch_id)
        keyed_table.upsert(table(spark, SCHEMA, [("repeated", 9)]), batch_id)
    return keyed_table


def test_reads_table_state_before_any_batch(stored):
    state = {"a": 0, "b": 0}
    for batch_id, rows in enumerate(BATCHES):
        assert_rows(stored.read(before=batch_id), state.items())
        state |= dict(rows)
    assert_rows(stored.read(), state.items())


def test_join_with_small_batch_filters_table_before_shuffle(
    spark, stored, shuffles_only
):
    joined_df = stored.joined_with(
        table(spark, "key string, note string", [("b", "x"), ("c", "y"), ("new", "z")])
    )
    assert (
        "Exchange hashpartitioning"
        not in get_physical_plan(joined_df).split("BroadcastHashJoin")[1]
    )
    assert_rows(joined_df, [("b", 0, "x"), ("c", 5, "y")])


def test_small_batch_accesses_only_affected_bucket_and_old_versions_expire(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 1)
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 25)
    initial_df = table(spark, SCHEMA, [(str(key), 0) for key in range(200)])
    KeyedTable(str(tmp_path), initial_df, ["key"]).start_from(initial_df)

    reopened_table = KeyedTable(str(tmp_path), initial_df, ["key"])
    for batch_id in range(4):
        reopened_table.upsert(table(spark, SCHEMA, [("7", batch_id)]), batch_id)
    bucket_counts = {
        folder.name: len(list(folder.glob("key_bucket=*")))
        for folder in tmp_path.glob("_snapshots/s*")
    }
    assert bucket_counts == {
        "snapshot_id=-1": 8,
        "snapshot_id=2": 1,
        "snapshot_id=3": 1,
    }
    assert [folder.name for folder in tmp_path.glob("batch_id=*")] == ["batch_id=3"]

    joined_df = reopened_table.joined_with(
        table(spark, "key string", [("7",)]), before=3
    )
    assert len({file.rpartition("/")[0] for file in joined_df.inputFiles()}) == 1
    assert_rows(joined_df, [("7", 2)])
    assert_rows(
        reopened_table.read(), [(str(key), 3 * (key == 7)) for key in range(200)]
    )


def test_bucket_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 1)
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 10)
    rows = [(str(key), 1) for key in range(50)]
    keyed_table = KeyedTable(str(tmp_path), table(spark, SCHEMA, []), ["key"])
    for batch_id, batch_rows in enumerate([rows[:5], rows[3:]]):
        keyed_table.upsert(table(spark, SCHEMA, batch_rows), batch_id)
    assert len(list(tmp_path.glob("_snapshots/snapshot_id=1/key_bucket=*"))) == 5
    assert_rows(keyed_table.read(), rows)
