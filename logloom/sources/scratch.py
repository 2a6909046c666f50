"""Materialize intermediate results so that they survive executor loss.

Results are written as Parquet tables under the shared ``spark.checkpoint.dir`` directory and deleted when
the application exits. Unlike an RDD checkpoint, a written table gives the planner accurate size statistics,
so a downstream join broadcasts it only if it really is small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from logloom.functions.sql import named_columns
from logloom.sources.filesystem import OwnFolder

MaterializedResult = tuple[DataFrame, dict[str, Any]]

_PREFIX = "logloom-"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_workspace: ContextVar["Workspace | None"] = ContextVar("scope", default=None)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is accessible to all executors."""
    scratch_dir = OwnFolder(spark, _get_scratch_root(spark), _PREFIX)
    scratch_dir.remove_at_exit()
    return str(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate a DataFrame once and return it with its lineage truncated."""
    if workspace := _current_workspace.get():
        return workspace.table(rows)
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession))


def materialize_and_measure(rows: DataFrame, **aggregates: str) -> MaterializedResult:
    """:func:`materialize` a DataFrame and compute aggregate metrics in the same pass."""
    if workspace := _current_workspace.get():
        return workspace.measured_table(rows, **aggregates)
    return _write_with_metrics(rows, create_scratch_dir(rows.sparkSession), aggregates)


class Workspace(ExitStack):
    """A context manager that holds a computation's intermediate tables and deletes them on exit."""

    def table(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but scoped to this workspace."""
        return _write_and_read(rows, self._new_folder(rows.sparkSession))

    def measured_table(self, rows: DataFrame, **aggregates: str) -> MaterializedResult:
        """Like :func:`materialize_and_measure`, but scoped to this workspace."""
        return _write_with_metrics(
            rows, self._new_folder(rows.sparkSession), aggregates
        )

    def _new_folder(self, spark: SparkSession) -> str:
        scratch_dir = OwnFolder(spark, _get_scratch_root(spark), _PREFIX)
        self.callback(scratch_dir.remove)
        return str(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything the current thread materialized within the block."""
    with Workspace() as workspace:
        workspace.callback(_current_workspace.reset, _current_workspace.set(workspace))
        yield


@contextmanager
def temporary_table(rows: DataFrame, **aggregates: str) -> Iterator[MaterializedResult]:
    """Like :func:`materialize_and_measure`, but delete the table on exit. Intended for long-running jobs."""
    with Workspace() as workspace:
        yield workspace.measured_table(rows, **aggregates)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, scratch_dir: str) -> DataFrame:
    """Write to Parquet and read it back. Shuffle files are cleaned up after the write unless the session disables it."""
    spark = rows.sparkSession
    path = f"{scratch_dir}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting or "true")
    try:
        rows.write.parquet(path)
    finally:
        if previous_setting is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
    return spark.read.schema(rows.schema).parquet(path)


def _write_with_metrics(
    rows: DataFrame, scratch_dir: str, aggregates: dict[str, str]
) -> MaterializedResult:
    observation = Observation()
    materialized_df = _write_and_read(
        rows.observe(observation, *named_columns(**aggregates)), scratch_dir
    )
    return materialized_df, observation.get


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"
