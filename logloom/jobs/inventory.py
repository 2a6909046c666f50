"""Build an inventory of log files, to verify that none were lost during rotation or copying."""

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.sql import named_columns
from logloom.functions.text import line_size_bytes
from logloom.operators.parsing import parse_lines
from logloom.sources.filesystem import Locations
from logloom.sources.log_files import LogFiles


def build_file_inventory(spark: SparkSession, paths: Locations) -> DataFrame:
    """Return the size, request count, parse error count and time range of each file, including empty files.

    ``text_bytes`` is the uncompressed size. All names and statistics are derived from the files
    themselves, which are not modified.
    """
    files = LogFiles.under(spark, paths)
    file_stats_df = (
        parse_lines(files.lines())
        .groupBy("file_path")
        .agg(
            *named_columns(
                line_bytes=f"sum({line_size_bytes('raw_line')})",
                lines="count(*)",
                requests="count(ts)",
                first_ts="min(ts)",
                last_ts="max(ts)",
            )
        )
    )
    return files.with_text_sizes(file_stats_df).select(
        "file_path",
        *named_columns(
            file_name="substring_index(file_path, '/', -1)",
            text_bytes="text_bytes",
            total_requests="coalesce(requests, 0)",
            parse_errors="coalesce(lines - requests, 0)",
        ),
        "first_ts",
        "last_ts",
    )
