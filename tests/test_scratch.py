from pathlib import Path
from unittest.mock import Mock

import pytest

from pricewarden.sources.scratch import CHECKPOINT_DIR_KEY, get_checkpoint_dir


def mock_session_without_checkpoint_dir(master: str, conf: dict[str, str]) -> Mock:
    context = Mock(master=master)
    context.getCheckpointDir.return_value = None
    return Mock(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    spark = mock_session_without_checkpoint_dir(
        "yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert get_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_session_without_checkpoint_dir(master, {}))


def test_local_mode_creates_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = mock_session_without_checkpoint_dir("local[8]", {})
    get_checkpoint_dir(spark)
    (checkpoint_dir,) = spark.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).parent == tmp_path
