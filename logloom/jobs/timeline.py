"""Merge the logs of all hosts in chronological order, for incident analysis and tools that need sorted input."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.sql import named_columns
from logloom.operators.parsing import parse_lines
from logloom.operators.ranges import (
    repartition_by_sample,
    compute_sample_fraction,
    shuffle_position_expr,
)
from logloom.sources.filesystem import Location
from logloom.sources.log_files import LogFiles, write_log_lines
from logloom.sources.scratch import temporary_table

# Spark pads part file numbers to five digits; a sixth would break the lexicographic order of the file names.
_MAX_FILES = 100_000
_RANGE_KEY = "array(unix_micros(ts), host_id, line_id)"


class MergeCounts(NamedTuple):
    """Counts of the distinct lines written to a merged log and of those dropped as malformed."""

    merged: int
    invalid: int


def merge_logs(lines: DataFrame, output: Location) -> MergeCounts:
    """Deduplicate ``(line_id, host_id, raw_line)`` rows and overwrite ``output`` with the valid lines, sorted.

    Concatenated in file name order, the files contain the unmodified lines sorted by UTC timestamp, then by
    host and line id. The data is range partitioned on that full sort key, so even a single second that holds
    a third of all lines is spread across tasks.
    """
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deduped_df = lines.select("line_id", "host_id", "raw_line").distinct()
    sort_cols = ["ts", "host_id", "line_id"]
    parsed_df = parse_lines(deduped_df).select(
        *sort_cols,
        "raw_line",
        *named_columns(
            place=shuffle_position_expr(num_partitions, *deduped_df.columns)
        ),
    )
    count_exprs = {"merged": "count(ts)", "invalid": "count_if(ts IS NULL)"}
    # Materialize first, since the range boundaries come from a sample. The sample lies in the first few staged files.
    with temporary_table(parsed_df, **count_exprs) as (staged_df, counts):
        valid_df = staged_df.filter("ts IS NOT NULL")
        num_files = min(num_partitions, _MAX_FILES)
        sample_df = valid_df.filter(
            F.col("place") < compute_sample_fraction(counts["merged"], num_files)
        )
        sample_keys = sample_df.selectExpr(_RANGE_KEY).toArrow().column(0).to_pylist()
        partitioned_df = repartition_by_sample(
            valid_df.drop("place"), num_files, _RANGE_KEY, sample_keys
        )
        write_log_lines(partitioned_df.sortWithinPartitions(*sort_cols), output)
    return MergeCounts(**counts)


def read_timeline(spark: SparkSession, path: Location) -> DataFrame:
    """Read a merged log as ``(line_no, ts, raw_line)``, where ``line_no`` is the 1-based position across all files."""
    return parse_lines(LogFiles.under(spark, path).numbered_lines()).select(
        "line_no", "ts", "raw_line"
    )
