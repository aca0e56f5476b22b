"""Tests for the shared checkpoint directory and the session configuration used by jobs."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from gaugeline.session import CHECKPOINT_DIR_KEY, materialize, release, get_shared_dir


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_cluster_requires_configured_shared_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_spark)


def test_only_materialized_dataframes_can_be_released(spark):
    materialized_df = materialize(spark.range(3))
    file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(file.parent)))
    release(materialized_df)
    assert not file.exists()


def test_state_store_uses_rocksdb_even_for_small_state(rig):
    def job(messages_df, run_options):
        return run_options.to_keyed_table(
            messages_df.groupBy("payload").count(), rig.path("t"), ["payload"]
        )

    [state_operator] = rig.feed(job, ["a"]).lastProgress.stateOperators
    assert "rocksdbPutCount" in state_operator.customMetrics


def test_starting_job_leaves_session_conf_unchanged(rig):
    conf_before = rig.spark.conf.getAll
    rig.feed(
        lambda messages_df, run_options: run_options.to_sink(
            messages_df, lambda batch_df, batch: None
        ),
        ["a"],
    )
    assert rig.spark.conf.getAll == conf_before
