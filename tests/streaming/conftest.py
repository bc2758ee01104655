from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from partyframe.sources.files import StagedOutput
from partyframe.streaming import tables


@pytest.fixture
def run_in_steps(monkeypatch):
    """Restart a streaming job after each input batch, with snapshots every two batches and two injected crashes.

    The first crash occurs after the batch is written but before it is committed. The second occurs just
    before publishing to the `crash_at` table, leaving it behind the job's other tables.
    """
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    original_publish = StagedOutput.publish

    def crash_before_commit(job):
        def write_and_crash(batch_df, batch_id):
            job.on_batch(batch_df, batch_id)
            raise OSError("the machine is gone")

        replace(job, on_batch=write_and_crash).catch_up()

    def crash_before_publishing(job, table_name):
        def publish_or_crash(staged_output):
            if f"/{table_name}/batch_id=" in staged_output.destination:
                raise OSError("the machine is gone")
            original_publish(staged_output)

        with monkeypatch.context() as patch:
            patch.setattr(StagedOutput, "publish", publish_or_crash)
            job.catch_up()

    def run(batch_writes, create_job, crash_at):
        crashes = {
            0: crash_before_commit,
            1: lambda job: crash_before_publishing(job, crash_at),
        }
        for step, _ in enumerate(batch_writes):
            if step in crashes:
                with pytest.raises(StreamingQueryException, match="machine is gone"):
                    crashes[step](create_job())
            create_job().catch_up()
        return create_job().catch_up()

    return run
