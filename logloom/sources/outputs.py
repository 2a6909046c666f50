"""Write job output directories."""

import re
from datetime import UTC, datetime
from os import fspath

from pyspark.sql import DataFrame, DataFrameWriter

from logloom.sources.filesystem import RESERVED_PREFIX, Location, OwnFolder, StoragePath

_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-\d+-|_SUCCESS|_temporary|spark-staging-)")


def partitioned_writer(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that partitions by ``columns`` and produces a few well-sized files per partition.

    The rebalance hint sends each small partition to one task and splits skewed partitions across many.
    """
    return rows.hint("rebalance", *columns).write.partitionBy(*columns)


def overwrite_output(
    rows: DataFrame,
    output_path: Location,
    file_format: str,
    partition_by: str | None = None,
    **options: str,
) -> None:
    """Overwrite previous output. Raise ``FileExistsError`` if the directory contains anything else.

    Rows are written to a sibling staging directory, so the previous output stays readable until the write
    completes. That output is then renamed to ``.logloom-replaced-<name>-<time>`` rather than deleted.
    Spark and this library both ignore that name when reading the parent directory.
    """
    target = StoragePath(rows.sparkSession, output_path)
    existing_names = target.names()
    for name in existing_names:
        if not (
            _SPARK_OUTPUT_PATTERN.match(name) or name.startswith(f"{partition_by}=")
        ):
            raise FileExistsError(
                f"{target} holds {name!r}, which is not earlier output"
            )
    writer = partitioned_writer(rows, partition_by) if partition_by else rows.write
    writer.format(file_format).options(**options)
    if not existing_names:
        writer.save(str(target), mode="append")
        return
    with OwnFolder(
        rows.sparkSession, str(target.parent), f"{RESERVED_PREFIX}draft-"
    ) as staging_dir:
        writer.save(str(staging_dir))
        backup_name = f"{RESERVED_PREFIX}replaced-{target.name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        target.move_to(target.parent / backup_name)
        staging_dir.move_to(target)


def overwrite_table(rows: DataFrame, output_path: Location) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    overwrite_output(rows, output_path, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(fspath(output_path))
