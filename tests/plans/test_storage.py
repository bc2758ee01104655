from pathlib import Path
from unittest.mock import Mock

import pytest

from partyframe.plans.storage import (
    cached,
    checkpoint_frame,
    new_work_dir,
    get_checkpoint_dir,
)


def test_checkpoints_and_work_dirs_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint_frame(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 5
    )
    assert Path(new_work_dir(spark, "trial")).parent == checkpoint_dir


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.invalid", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(17)
    with pytest.raises(KeyError), cached(df):
        with cached(df):
            df.count()
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory
