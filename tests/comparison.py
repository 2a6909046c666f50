"""Helpers for comparing Spark results and schemas with DuckDB, and for inspecting query plans and metrics."""

import math
import re
from collections.abc import Callable, Iterator
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query, ignoring row order."""
    actual = df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the final physical plan, without the initial plans that adaptive query execution replaced."""
    execution = df._jdf.queryExecution()
    if "isFinalPlan=false" in execution.executedPlan().toString():
        df.toArrow()
    plan = execution.executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1 .*\n)*", "", plan)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total rows read by an action's scans, excluding pages skipped by predicate pushdown."""
    return _sum_stage_metric(spark, action, "inputRecords")


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total rows written by an action's shuffles."""
    return _sum_stage_metric(spark, action, "shuffleWriteRecords")


def max_task_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the maximum number of shuffle rows read by any single task of an action."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    stages = [
        stage
        for stage in _run_and_get_stages(spark, action)
        if stage.shuffleReadRecords()
    ]
    summaries = (
        status_store.taskSummary(stage.stageId(), stage.attemptId(), quantiles).get()
        for stage in stages
    )
    return int(
        max(
            summary.shuffleReadMetrics().readRecords().apply(0) for summary in summaries
        )
    )


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    return sum(getattr(stage, metric)() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> Iterator:
    def iter_stages_newest_first() -> Iterator:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return map(stages.apply, range(stages.size()))

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    action()
    return takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        return "instant" if getattr(data_type, "tz", None) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    columns = table.sort_by([(name, "ascending") for name in non_float_cols]).columns
    normalized_columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in columns
    )
    return list(
        zip(*(column.to_pylist() for column in normalized_columns), strict=True)
    )


def _approx_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
