"""Where jobs write: the session's checkpoint folder and fresh run folders."""

from __future__ import annotations

from crashlens.session import checkpoint_root, new_run_dir


def test_checkpoint_root_follows_the_session(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")


def test_each_run_gets_its_own_folder(spark):
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{checkpoint_root(spark)}/crashlens/job/")
