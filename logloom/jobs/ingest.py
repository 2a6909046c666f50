"""Ingest raw lines exactly once into a typed request table and a quarantine table.

Both are plain Parquet, written in one pass::

    <warehouse>/table=requests/utc_day=<day of the request>/shipped_day=<day>/
    <warehouse>/table=quarantine/utc_day=<day it was shipped>/shipped_day=<day>/

Each load appends only lines that are not already stored. Spark commits only complete files, so an
interrupted load can be finished by rerunning it, and late-arriving lines are appended to their day's
partition without rewriting it. Concurrent loads are not supported.
"""

import secrets
from collections.abc import Callable
from os import fspath

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.sql import extend, named_columns
from logloom.functions.times import utc_date
from logloom.operators.parsing import REQUEST_COLUMNS, parse_lines
from logloom.sources.filesystem import Location, StoragePath
from logloom.sources.outputs import partitioned_writer
from logloom.sources.tables import empty_table

REQUESTS = "requests"
QUARANTINE = "quarantine"

_ORIGIN = "line_id BIGINT, host_id BIGINT, file_id BIGINT, shipped_at TIMESTAMP"
_SCHEMAS = {
    REQUESTS: f"""{_ORIGIN}, ip STRING, remote_user STRING, ts TIMESTAMP, ts_local TIMESTAMP_NTZ,
        utc_offset_min INT, method STRING, uri STRING, protocol STRING, status INT,
        resp_bytes BIGINT, referrer STRING, user_agent STRING""",
    QUARANTINE: f"{_ORIGIN}, raw_line STRING, reject_reason STRING",
}
_FOLDER_COLUMNS = ("table", "utc_day", "shipped_day")


def ingest_lines(lines: DataFrame, warehouse: Location) -> None:
    """Ingest ``access_lines`` rows into the tables under the ``warehouse`` directory."""
    append_new_lines(lines, _parse_and_route_lines, warehouse)


def read_ingested(
    spark: SparkSession, warehouse: Location, table: str = REQUESTS
) -> DataFrame:
    """Read the :data:`REQUESTS` or :data:`QUARANTINE` table. Filter on ``utc_day`` to prune partitions."""
    return read_appended(spark, warehouse, table, _SCHEMAS[table])


def append_new_lines(
    lines: DataFrame, transform: Callable[[DataFrame], DataFrame], warehouse: Location
) -> None:
    """Transform the lines not yet in the warehouse and append each to the table named in its ``table`` column.

    ``transform`` must operate row by row, preserve ``line_id`` and ``shipped_at``, and output the
    request time as ``ts``.
    """

    def prepare_output(df: DataFrame) -> DataFrame:
        return extend(
            transform(df),
            utc_day=utc_date("coalesce(ts, shipped_at)"),
            shipped_day=utc_date("shipped_at"),
        )

    new_lines_df = lines.join(
        _read_existing_ids(prepare_output(lines), warehouse), "line_id", "left_anti"
    ).distinct()
    writer = partitioned_writer(prepare_output(new_lines_df), *_FOLDER_COLUMNS)
    # With the default attempt ID, Hadoop would also commit pending files left by a killed load.
    writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
    writer.parquet(fspath(warehouse), mode="append")


def read_appended(
    spark: SparkSession, warehouse: Location, table: str, schema: str
) -> DataFrame:
    """Read the ``schema`` columns, ``utc_day`` and ``shipped_day`` of a table written by :func:`append_new_lines`."""
    table_path = StoragePath(spark, warehouse) / f"table={table}"
    schema = f"{schema}, utc_day DATE, shipped_day DATE"
    return (
        spark.read.schema(schema).parquet(str(table_path))
        if table_path.exists()
        else empty_table(spark, schema)
    )


def summarize_ingestion(spark: SparkSession, warehouse: Location) -> DataFrame:
    """Summarize both tables by server, day and ``outcome`` (``loaded`` or a reject reason)."""
    loaded_df = (
        read_ingested(spark, warehouse, REQUESTS)
        .groupBy("host_id", *named_columns(outcome="'loaded'"), "utc_day")
        .agg(
            *named_columns(
                line_count="count(*)",
                resp_bytes="sum(resp_bytes)",
                unique_ips="count(DISTINCT ip)",
            )
        )
    )
    rejected_df = (
        read_ingested(spark, warehouse, QUARANTINE)
        .groupBy("host_id", *named_columns(outcome="reject_reason"), "utc_day")
        .agg(*named_columns(line_count="count(*)"))
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def _parse_and_route_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).selectExpr(
        "line_id",
        "host_id",
        "file_id",
        "shipped_at",
        *REQUEST_COLUMNS,
        "reject_reason",
        "IF(reject_reason IS NULL, NULL, raw_line) AS raw_line",
        f"IF(ts IS NULL, '{QUARANTINE}', '{REQUESTS}') AS table",
    )


def _read_existing_ids(rows: DataFrame, warehouse: Location) -> DataFrame:
    """Read the stored line IDs that ``rows`` could duplicate.

    A duplicate maps to the same partition as its original, so only the partitions that ``rows`` map to
    are scanned, regardless of how much history the warehouse holds.
    """
    spark = rows.sparkSession
    root = StoragePath(spark, warehouse)
    if any(name.startswith("table=") for name in root.names()):
        partition_dir_expr = " || '/' || ".join(
            f"'{column}=' || string(`{column}`)" for column in _FOLDER_COLUMNS
        )
        id_ranges_df = rows.groupBy(*_FOLDER_COLUMNS).agg(
            *named_columns(lowest="min(line_id)", highest="max(line_id)")
        )
        partition_dirs, min_id, max_id = id_ranges_df.selectExpr(
            f"collect_list({partition_dir_expr})", "min(lowest)", "max(highest)"
        ).first()
        if existing_paths := [
            str(path) for name in partition_dirs if (path := root / name).exists()
        ]:
            existing_ids_df = spark.read.schema("line_id BIGINT").parquet(
                *existing_paths
            )
            return existing_ids_df.filter(f"line_id BETWEEN {min_id} AND {max_id}")
    return empty_table(spark, "line_id BIGINT")
