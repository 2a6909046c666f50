"""Tests for persisted tables, output directories and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from logloom.operators.upserts import KeyedTable
from logloom.sources.log_files import read_log_lines, write_log_lines
from logloom.sources.outputs import overwrite_output
from logloom.sources.scratch import Workspace, materialize, create_scratch_dir
from tests.builders import count_rows_on_disk, collect_sorted

COUNTS = KeyedTable(
    name="counts",
    schema="key BIGINT, hits BIGINT",
    partition="key div 10",
    measures={"hits": "sum"},
)


def test_overwrite_replaces_and_backs_up_previous_output(spark, tmp_path):
    for row_count in (5, 3):
        overwrite_output(spark.range(row_count), tmp_path / "numbers", "parquet")
    assert [
        count_rows_on_disk(directory) for directory in sorted(tmp_path.iterdir())
    ] == [5, 3]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 3


def test_failed_write_leaves_previous_output_in_place(spark, tmp_path):
    overwrite_output(spark.range(5), tmp_path / "numbers", "parquet")
    with pytest.raises(Exception, match="made to fail"):
        overwrite_output(
            spark.range(1).selectExpr("int(raise_error('made to fail'))"),
            tmp_path / "numbers",
            "parquet",
        )
    assert (
        spark.read.parquet(str(tmp_path / "numbers")).count()
        == count_rows_on_disk(tmp_path)
        == 5
    )


def test_reading_parent_directory_skips_overwritten_logs(spark, tmp_path):
    for _ in range(2):
        write_log_lines(
            spark.range(100).selectExpr("string(id) AS raw_line"), tmp_path / "web1"
        )
    assert [
        read_log_lines(spark, tmp_path / pattern).count()
        for pattern in ("", "*", "web*")
    ] == [100] * 3


def test_workspace_cleans_up_tables_and_leaves_config_unchanged(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_state = set(checkpoint_dir.iterdir()), spark.conf.getAll
    with Workspace() as workspace:
        assert workspace.table(spark.range(10)).count() == 10
    assert (set(checkpoint_dir.iterdir()), spark.conf.getAll) == initial_state


def test_overwrite_rejects_path_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        overwrite_output(spark.range(3), tmp_path, "parquet")
    with pytest.raises(FileExistsError):
        overwrite_output(spark.range(3), tmp_path / "notes.txt", "parquet")
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        checkpoint_dir in Path(urlparse(file).path).parents for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example:7077", "local-cluster[2,1,1024]"]
)
def test_create_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
