from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import collect_values
from tidegauge.scratch import (
    StagedPartitions,
    ScratchWorkspace,
    materialize,
    new_scratch_path,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_path_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_staged_partitions_are_read_separately_and_cleaned_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    df = spark.range(5).selectExpr("id", "if(id < 3, '../é', '') AS name")
    with StagedPartitions(df, "name", salt_by="id") as staged:
        assert sorted(collect_values(staged.group("../é"), "id")) == [0, 1, 2]
        assert (staged.group("").count(), staged.all().count()) == (2, 5)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_workspace_is_cleaned_up_on_exit(spark):
    with ScratchWorkspace(spark, "steps") as workspace:
        assert (
            workspace.store(workspace.store(spark.range(3)).filter("id > 0")).count()
            == 2
        )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("steps-*"))
