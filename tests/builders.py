"""Test data builders. All IP addresses, usernames and sites are synthetic."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.sources.tables import SCHEMAS

START = datetime(2024, 3, 4, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after :data:`START`."""
    return START + timedelta(seconds=seconds)


def log_line(
    ip: str = "10.0.0.1",
    time: str | datetime = "04/Mar/2024:09:15:30 +0000",
    request: str = "GET /shelf HTTP/1.1",
    status: object = 200,
    size: object = 512,
    agent: str = "Reader/1.0",
) -> str:
    timestamp = time if isinstance(time, str) else time.strftime("%d/%b/%Y:%H:%M:%S %z")
    return f'{ip} - - [{timestamp}] "{request}" {status} {size} "https://a.example/" "{agent}"'


def make_line_row(line_id: int, raw_line: str | None, **overrides: object) -> dict:
    """Build an ``access_lines`` row."""
    defaults = {"host_id": 1, "file_id": 1, "shipped_at": START}
    return {"line_id": line_id, "raw_line": raw_line} | defaults | overrides


def make_request_row(request_id: int, second: int = 0, **overrides: object) -> dict:
    """Build a ``request_archive`` row."""
    request_defaults = {
        "host_id": 1,
        "ip": "10.0.0.1",
        "utc_offset_min": 0,
        "method": "GET",
        "uri": "/",
    }
    response_defaults = {"protocol": "HTTP/1.1", "status": 200, "resp_bytes": 100}
    return (
        {"request_id": request_id, "ts": at(second)}
        | request_defaults
        | response_defaults
        | overrides
    )


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is either a DDL string or a table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame with several partitions, so that Spark actually runs tasks on it."""
    return spark.createDataFrame(make_arrow_table(schema, rows)).repartition(3)


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark,
        "access_lines",
        [make_line_row(line_id, line) for line_id, line in enumerate(lines)],
    )


def write_tables(folder: Path, **rows: list) -> str:
    """Write every table to ``folder`` as Parquet. Tables without given rows are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def collect_sorted(rows: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    columns = (
        column.to_pylist() for column in rows.orderBy(*rows.columns).toArrow().columns
    )
    return list(zip(*columns, strict=True))


def count_rows_on_disk(folder: Path) -> int:
    """Count the rows in all Parquet part files under ``folder``, including unreferenced files."""
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )
