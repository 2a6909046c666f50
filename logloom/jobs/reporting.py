"""Jobs that build, save and load log reports."""

from os import fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import bucket_width
from logloom.operators.joins import union_all
from logloom.operators.ranking import validate_limit
from logloom.operators.reports import REPORT_SCHEMA, build_report
from logloom.operators.saved_reports import parse_saved_reports
from logloom.operators.summaries import summarize_lines, to_totals_rows
from logloom.sources.filesystem import Location, Locations
from logloom.sources.log_files import LogFiles
from logloom.sources.outputs import overwrite_table
from logloom.sources.report_files import read_reports, write_report, write_reports
from logloom.sources.scratch import cached


def analyze_logs(
    spark: SparkSession,
    paths: Locations,
    top: int = 10,
    descending: bool = True,
    dates_by: str = "none",
) -> DataFrame:
    """Build an exact report over any number of log files in a single pass, returned as one nested row.

    ``top`` limits each ranked list, which holds the most frequent keys if ``descending`` and the least
    frequent otherwise. ``dates_by`` buckets timestamps by second (``none``), ``hour`` or ``day``. Malformed
    lines count only toward ``parseErrors``. ``fileSize`` is the size of the files on disk.
    """
    validate_limit(top)
    bucket_width(dates_by)
    files = LogFiles.under(spark, paths)
    report = build_report(summarize_lines(files.lines(), dates_by), top, descending)
    stats = report.processingStats.withField(
        "fileSize", F.lit(files.total_bytes).cast("long")
    )
    return report.withColumn("processingStats", stats)


def save_log_report(
    spark: SparkSession,
    paths: Locations,
    output: Location,
    top: int = 10,
    descending: bool = True,
    dates_by: str = "none",
) -> None:
    """Write the report from :func:`analyze_logs` to the JSON file ``output``."""
    write_report(analyze_logs(spark, paths, top, descending, dates_by), output)


def save_host_reports(
    lines: DataFrame,
    hosts: DataFrame,
    output: Location,
    top: int = 10,
    descending: bool = True,
    dates_by: str = "none",
) -> DataFrame:
    """Write one JSON report per host in a single job, then read the reports back and return them.

    A host in ``hosts`` that has no log lines gets a report with zero counts.
    """
    group_cols = ["host_id"]
    summaries = union_all(
        [
            summarize_lines(lines, dates_by, group_cols),
            to_totals_rows(hosts, group_cols),
        ]
    )
    write_reports(
        build_report(summaries, top, descending, group_cols), output, "host_id"
    )
    return read_reports(lines.sparkSession, output, f"host_id BIGINT, {REPORT_SCHEMA}")


def load_saved_reports(
    saved_reports: DataFrame, output: Location
) -> tuple[DataFrame, DataFrame]:
    """Load archived JSON reports into the ``reports`` and ``quarantine`` tables under ``output``.

    Valid reports become typed rows; invalid ones are quarantined with their raw text for repair. Returns both tables.
    """
    with cached(parse_saved_reports(saved_reports)) as parsed_df:
        valid_df = parsed_df.filter("readable").drop("readable", "report_text")
        invalid_df = parsed_df.filter("NOT readable").select(*saved_reports.columns)
        output_dir = fspath(output)
        return overwrite_table(valid_df, f"{output_dir}/reports"), overwrite_table(
            invalid_df, f"{output_dir}/quarantine"
        )
