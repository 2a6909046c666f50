"""Streaming from log directories. Every trigger re-lists the directory, so files are found regardless of name.

:func:`watch_folder` ingests whole files that are moved in once complete. :func:`tail_logs` ingests lines
from files that are still being written and rotated. Both commit their progress atomically with their
output, so an interruption never drops or duplicates a line. Neither modifies the source directory.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.sql import extend, literal, named_columns
from logloom.functions.text import line_size_bytes
from logloom.functions.times import DAY, period
from logloom.sources.arrow_files import COMPRESSIONS
from logloom.sources.filesystem import Location
from logloom.sources.live_logs import (
    LogSegment,
    compute_split_offsets,
    reconcile_segments,
    read_complete_lines,
)
from logloom.sources.log_files import LogFiles
from logloom.sources.log_listing import list_log_files, resolve_paths
from logloom.sources.scratch import materialize, materialize_and_measure
from logloom.sources.table_store import Table, TableStore
from logloom.streaming.deliveries import BatchUpdater, run_on_trigger
from logloom.tasks import Batches, Columns, map_partitions, iter_tuples

COLLECTED_LINES = Table(
    name="collected_lines",
    schema="log_name STRING, byte_offset BIGINT, raw_line STRING, collected_at TIMESTAMP",
    partition=period("collected_at", DAY),
)
PROCESSED_FILES = Table(
    name="read_files",
    schema="file_path STRING, read_bytes BIGINT",
    sort_key="xxhash64(file_path)",
)

_SEGMENTS_TYPE = (
    "ARRAY<STRUCT<path STRING, start BIGINT, size BIGINT, fingerprint BINARY>>"
)
_LOG_OFFSETS = Table(
    name="log_positions",
    schema=f"log_name STRING, parts {_SEGMENTS_TYPE}, collected BIGINT",
)
# A rotation suffix is either an index that increases with the file's age, or a date with an optional hour.
_ROTATION_SUFFIX_PATTERN = literal(
    r"(?:\.(\d{1,5})|[-._](\d{4}-?\d\d-?\d\d(?:-?\d\d)?))"
    + rf"(?:\.(?:{'|'.join(COMPRESSIONS)}))?\z"
)


def watch_folder(
    spark: SparkSession,
    log_dir: Location,
    store: TableStore,
    updater: BatchUpdater,
    interval: str | None = None,
    max_files: int = 10_000,
) -> StreamingQuery:
    """Pass each new file's ``(file_path, raw_line)`` rows to ``updater`` once, about ``max_files`` files per commit.

    Files are read as in ``read_log_lines``, regardless of name or compression. Empty files are skipped until
    they have content. If a file's size changes after it was processed, an error naming the file is raised.
    """
    if "batch_id" in store.latest().notes:
        raise ValueError(
            f"{store.root} is fed by another stream, which keeps no list of the files it has read"
        )

    def process_new_files() -> None:
        listing_df = materialize(
            list_log_files(spark, resolve_paths(spark, log_dir)).filter(
                "size_bytes > 0"
            )
        )
        joined_df = listing_df.join(
            store.latest().read_near(PROCESSED_FILES, listing_df), "file_path", "left"
        )
        pending_df, metrics = materialize_and_measure(
            joined_df.filter("NOT read_bytes <=> size_bytes"),
            files="count(*)",
            changed="min(IF(read_bytes IS NULL, NULL, file_path))",
        )
        if metrics["changed"]:
            raise OSError(
                f"{metrics['changed']} has changed since it was read; logs that grow must be followed"
            )
        num_batches = -(-metrics["files"] // max_files)
        for batch_index in range(num_batches):
            files = LogFiles(
                pending_df.filter(
                    f"pmod(xxhash64(file_path), {num_batches}) = {batch_index}"
                ).drop("read_bytes")
            )
            with store.transaction() as snapshot:
                updater(snapshot, files.lines())
                snapshot.append(
                    PROCESSED_FILES, files.sizes().toDF("file_path", "read_bytes")
                )

    return run_on_trigger(spark, process_new_files, interval)


def tail_logs(
    spark: SparkSession,
    log_dir: Location,
    store: TableStore,
    updater: BatchUpdater | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new complete line to :data:`COLLECTED_LINES`, and pass the same rows to ``updater``.

    A log consists of a file such as ``access.log`` and its rotated files, such as ``access.log.1``,
    ``access.log.2.gz`` or ``access.log-20240304``. A line is keyed by its ``log_name``, relative to
    ``log_dir``, and its cumulative ``byte_offset`` across rotations. Only LF terminates a line; a partial
    line is deferred until it is complete.

    Each trigger reads the new bytes, in ranges distributed across the executors, plus the first few kilobytes
    of each file. If a log rotates mid-trigger, the trigger fails and is safe to retry. The file system must be
    accessible to Arrow.
    """

    def process_new_lines() -> None:
        split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        parallelism = spark.sparkContext.defaultParallelism
        with store.transaction() as snapshot:
            logs_df = _list_current_logs(spark, log_dir).join(
                snapshot.read(_LOG_OFFSETS), "log_name", "full"
            )
            read_plan_df, plan_metrics = materialize_and_measure(
                map_partitions(
                    logs_df.repartition(parallelism),
                    partial(_plan_read_ranges, step=split_bytes),
                    f"{_LOG_OFFSETS.schema}, cuts ARRAY<BIGINT>",
                ),
                ranges="coalesce(sum(size(cuts) - 1), 0)",
            )
            if not plan_metrics["ranges"]:
                return
            lines_df, read_metrics = materialize_and_measure(
                _read_new_lines(read_plan_df, plan_metrics["ranges"]), lines="count(*)"
            )
            if not read_metrics["lines"]:
                return
            snapshot.append(COLLECTED_LINES, lines_df)
            end_offsets_df = lines_df.groupBy("log_name").agg(
                *named_columns(
                    reached=f"max(byte_offset + {line_size_bytes('raw_line')})"
                )
            )
            new_offsets_df = extend(
                read_plan_df.join(end_offsets_df, "log_name", "left"),
                position="coalesce(reached, collected)",
            )
            snapshot.replace(
                _LOG_OFFSETS,
                new_offsets_df.selectExpr("log_name", "parts", "position AS collected"),
            )
            if updater:
                updater(snapshot, lines_df)

    return run_on_trigger(spark, process_new_lines, interval)


def _list_current_logs(spark: SparkSession, log_dir: Location) -> DataFrame:
    """Return ``(log_name, files)``, oldest file first. While a file is being compressed, list only the original."""
    roots = resolve_paths(spark, log_dir)
    if len(roots) > 1:
        raise ValueError(
            f"{log_dir} matches several paths, but logs are named by their place in one folder"
        )
    files_df = extend(
        list_log_files(spark, roots).filter("size_bytes > 0"),
        log_name=f"regexp_replace(substr(file_path, {len(roots[0]) + 2}), {_ROTATION_SUFFIX_PATTERN}, '')",
        _number=f"try_cast(regexp_extract(file_path, {_ROTATION_SUFFIX_PATTERN}, 1) AS BIGINT)",
        _date=f"try_cast(replace(regexp_extract(file_path, {_ROTATION_SUFFIX_PATTERN}, 2), '-') AS BIGINT)",
        age=f"coalesce(_number, {10**11} - _date, -1)",
    )
    deduped_df = files_df.groupBy("log_name", "age").agg(
        *named_columns(file="min(struct(file_path, size_bytes))")
    )
    return deduped_df.groupBy("log_name").agg(
        *named_columns(files="sort_array(collect_list(struct(age, file)), false).file")
    )


def _read_new_lines(read_plan_df: DataFrame, num_ranges: int) -> DataFrame:
    starts_df = read_plan_df.selectExpr(
        "*", "posexplode(slice(cuts, 1, size(cuts) - 1)) AS (number, start)"
    )
    ranges_df = starts_df.selectExpr(
        "log_name", "parts", "start", "cuts[number + 1]", "number = 0"
    )
    num_partitions = min(
        num_ranges,
        int(read_plan_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    lines_df = map_partitions(
        ranges_df.repartition(num_partitions),
        _read_line_ranges,
        "log_name STRING, byte_offset BIGINT, raw_line BINARY",
    )
    return lines_df.withColumns(
        {
            "raw_line": lines_df.raw_line.cast("string"),
            "collected_at": F.lit(datetime.now(UTC)),
        }
    )


def _plan_read_ranges(batches: Batches, step: int) -> Iterator[Columns]:
    for log_name, files, stored_segments, committed_offset in iter_tuples(batches):
        stored_segments, committed_offset = [
            LogSegment(**segment) for segment in stored_segments or []
        ], committed_offset or 0
        segments = reconcile_segments(
            stored_segments, [tuple(file.values()) for file in files or []]
        )
        # Retain the stored segments of a log with no files, so its offsets continue if it reappears.
        yield [log_name], [segments or stored_segments], [committed_offset], [
            compute_split_offsets(segments, committed_offset, step)
        ]


def _read_line_ranges(batches: Batches) -> Iterator[Columns]:
    for log_name, segments, *bounds in iter_tuples(batches):
        for offset, block in read_complete_lines(
            [LogSegment(**segment) for segment in segments], *bounds
        ):
            lines = pa.array(block[:-1].split(b"\n"), pa.binary())
            sizes = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
            yield pa.repeat(log_name, len(lines)), offset + np.cumsum(
                sizes
            ) - sizes, lines
