"""Tests for scratch storage, concurrent Spark actions and Python tasks."""

import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from landfall.runtime import scratch, storage, tasks
from landfall.runtime.concurrency import run_concurrently


def test_temporary_folder_cleanup_preserves_other_scratch_dirs(spark):
    other_dir = Path(scratch.create_scratch_dir(spark, "lasting").removeprefix("file:"))
    with scratch.temporary_folder(spark, "passing") as temp_dir:
        assert temp_dir.startswith(scratch.get_scratch_root(spark))
        assert scratch.materialize(spark.range(3), temp_dir).count() == 3
    assert other_dir.exists() and not Path(temp_dir.removeprefix("file:")).exists()


def test_working_tables_from_any_thread_are_deleted_on_context_exit(spark):
    with scratch.working_tables(spark, "step"):
        scoped_dfs = [
            scratch.materialize(spark.range(1)),
            *scratch.materialize_all(spark.range(1)),
        ]
    all_dfs = [*scoped_dfs, scratch.materialize(spark.range(1))]
    files_exist = [storage.exists(spark, df.inputFiles()[0]) for df in all_dfs]
    assert files_exist == [False, False, True]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_scratch_root(make_session({"spark.checkpoint.dir": "hdfs:///tmp/"}))
        == "hdfs:///tmp"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_session({}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(time.sleep(0.2))]
        )
    assert finished


def test_concurrent_actions_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    assert run_concurrently(
        spark, [lambda: context.getLocalProperty("owner"), int]
    ) == ["nightly", 0]


def test_map_batches_limits_batch_size_for_large_rows(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    text_df = spark.range(0, 2000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    batch_sizes = [
        row.size
        for row in tasks.map_batches(text_df, get_batch_sizes, "size long").collect()
    ]
    assert len(batch_sizes) > 1 and max(batch_sizes) < 1.1 * tasks.BATCH_BYTES
