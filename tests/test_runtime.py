"""Tests for checkpointing to shared storage and running Spark actions concurrently."""

from unittest.mock import Mock

import pytest

from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.runtime.scratch import checkpoint, get_checkpoint_dir


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock(
        **{
            "conf.get": {"spark.checkpoint.dir": checkpoint_dir}.get,
            "sparkContext.master": "yarn",
        }
    )
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///scratch")
    assert get_checkpoint_dir(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session(None))


def test_checkpoint_is_unaffected_by_source_changes(spark, tmp_path):
    source = tmp_path / "rows.txt"
    source.write_text("before\n")
    checkpointed_df = checkpoint(spark.read.text(str(source)))
    source.write_text("after\n")
    assert checkpointed_df.collect() == [("before",)]


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("made.up", "caller")
    try:
        assert run_concurrently(
            spark, [spark.range(3).count, lambda: sc.getLocalProperty("made.up")]
        ) == [3, "caller"]
    finally:
        sc.setLocalProperty("made.up", None)
