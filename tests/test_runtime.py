"""Tests for the storage location and cleanup of checkpointed intermediate results."""

from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import pytest

from formbook.runtime import (
    pin,
    checkpoint_result,
    release_checkpoints,
    saved,
    shared_folder,
)


@dataclass
class FakeSparkContext:
    master: str
    folder: str | None = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(sparkContext=FakeSparkContext(master), conf=conf)


def test_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert shared_folder(session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_checkpoint_is_written_to_shared_dir_and_stable_across_reads(spark):
    df = pin(spark.range(10).selectExpr("unix_micros(now()) + id AS x"))
    assert all(shared_folder(spark).split(":")[-1] in file for file in df.inputFiles())
    assert sorted(df.select("x").collect()) == sorted(df.select("*").collect())


def test_only_checkpoints_are_released_and_result_survives_intermediate_cleanup(
    spark, tmp_path
):
    def list_checkpoints() -> set[Path]:
        return set(Path(shared_folder(spark).removeprefix("file:")).rglob("pinned-*"))

    initial_checkpoints = list_checkpoints()
    saved_df = saved(spark.range(3), str(tmp_path))
    result_df = checkpoint_result(spark, lambda: pin(pin(saved_df)))
    assert len(list_checkpoints() - initial_checkpoints) == 1 and result_df.count() == 3
    release_checkpoints(result_df, saved_df)
    assert list_checkpoints() == initial_checkpoints and saved_df.count() == 3
