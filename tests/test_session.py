"""Tests for the shared folder and concurrent job execution."""

from types import SimpleNamespace

import pytest

from waybill.session import materialize, run_concurrently, scratch_folder, shared_folder


def test_checkpoints_and_scratch_output_use_shared_folder(spark):
    folder = shared_folder(spark)
    assert materialize(spark.range(3)).count() == 3
    assert folder in spark.sparkContext.getCheckpointDir()
    assert folder in scratch_folder(spark, "job") != scratch_folder(spark, "job")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
