"""Test how the scratch directory for intermediate results is resolved."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from churnlab.sources import scratch


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = mock_session_without_checkpoint_dir("yarn")
    spark.conf.get.side_effect = {scratch.CHECKPOINT_DIR_KEY: "hdfs:///shared"}.get
    first_path, second_path = (
        scratch.new_scratch_path(spark, "report") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/report-") and first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_dir(mock_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    spark = mock_session_without_checkpoint_dir("local[8]")
    scratch.get_scratch_dir(spark)
    (checkpoint_dir,) = spark.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()
