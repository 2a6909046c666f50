"""Command-line interface for reporting on log files, generating sample logs and running table jobs."""

import argparse
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from logloom.analytics.funnels import FunnelStep, visit_funnel
from logloom.functions.times import GRANULARITIES
from logloom.jobs.blocklist import read_rules, evaluate_rule_impact
from logloom.jobs.export import export_logs
from logloom.jobs.ingest import QUARANTINE, ingest_lines, read_ingested
from logloom.jobs.inventory import build_file_inventory
from logloom.jobs.pseudonymize import write_pseudonymized
from logloom.jobs.repair import repair_lines
from logloom.jobs.reporting import analyze_logs
from logloom.jobs.running_summary import build_current_report
from logloom.jobs.search import index_lines, search_lines
from logloom.jobs.summary_archive import HITS, TOTALS, summarize_files
from logloom.jobs.synthesize import DEFAULT_LINES, write_sample_log
from logloom.jobs.timeline import merge_logs
from logloom.operators.reports import build_report
from logloom.operators.summaries import merge_stored_summaries
from logloom.plans.catalog import build_query_catalog
from logloom.plans.inputs import read_site_requests
from logloom.session import get_session
from logloom.sources.filesystem import StoragePath
from logloom.sources.outputs import overwrite_output
from logloom.sources.report_files import write_report
from logloom.sources.scratch import cached
from logloom.sources.table_store import TableStore
from logloom.sources.tables import load_table
from logloom.streaming.folders import tail_logs, watch_folder
from logloom.streaming.logs import make_report_updater

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 on success, 1 if the job failed."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(_get_spark_session(), options)
    except (ValueError, OSError, PySparkException) as error:
        print(f"logloom: {error}", file=sys.stderr)
        return 1
    except Py4JJavaError as error:
        print(f"logloom: {error.java_exception.getMessage()}", file=sys.stderr)
        return 1
    return 0


def format_report(report: Row) -> str:
    """Format a report as plain text for the terminal."""
    time_range = report.timeRange
    stats = report.processingStats
    metrics = {
        "Requests": report.totalRequests,
        "Clients": report.uniqueIps,
        "User agents": report.uniqueUserAgents,
        "Time range": (
            f"{time_range.start} to {time_range.end}" if time_range.start else "none"
        ),
        "Malformed lines": stats.parseErrors,
        "Input size": f"{stats.fileSize / 2**20:.2f} MiB",
    }
    lines = [f"{label:<17}{value}" for label, value in metrics.items()]
    for title, entries in (
        ("Client", report.ips),
        ("Status", report.codes),
        ("Time", report.dates),
    ):
        lines += ["", f"{'Rank':>4} {'Requests':>11}  {title}"]
        lines += [
            f"{rank:>4} {entry.hits:>11}  {entry.key}"
            for rank, entry in enumerate(entries, 1)
        ]
    return "\n".join(lines)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report the busiest clients, status codes and times of log files."""
    _output_report(
        analyze_logs(
            spark, options.paths, options.top, not options.asc, options.dates_by
        ),
        options,
    )


def _inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    """List every log file with its size, requests, malformed lines and time range."""
    _show_or_write(
        build_file_inventory(spark, options.paths).orderBy("file_path"), options
    )


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a reproducible sample log."""
    write_sample_log(spark, options.output, options.lines, options.seed, options.end)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load access_lines into a request table and a quarantine table."""
    ingest_lines(load_table(spark, options.data_dir, "access_lines"), options.output)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recover valid requests from the quarantine table written by ingest."""
    if not StoragePath(spark, options.warehouse).exists():
        raise FileNotFoundError(f"there is no warehouse at {options.warehouse}")
    repair_lines(read_ingested(spark, options.warehouse, QUARANTINE), options.warehouse)


def _try_rules(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show how much traffic in access_lines each rule would allow or deny."""
    impact = evaluate_rule_impact(
        read_rules(spark, options.rules),
        load_table(spark, options.data_dir, "access_lines"),
    )
    _show_or_write(impact.orderBy(impact.hits.desc(), "network"), options)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write request_archive as log files per server."""
    export_logs(load_table(spark, options.data_dir, "request_archive"), options.output)


def _summarize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store a mergeable summary of every log in access_lines and log_files."""
    lines, files = (
        load_table(spark, options.data_dir, name)
        for name in ("access_lines", "log_files")
    )
    summarize_files(lines, files, TableStore(spark, options.output))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a report from stored summaries without reading the raw logs."""
    snapshot = TableStore(spark, options.store).latest()
    if not snapshot.has(TOTALS):
        raise FileNotFoundError(f"there are no summaries at {options.store}")
    merged = merge_stored_summaries(snapshot.read(TOTALS), snapshot.read(HITS))
    _output_report(build_report(merged, options.top, not options.asc), options)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a folder's new log files to a stored report, and show it."""
    store = TableStore(spark, options.store)
    update_report = make_report_updater(options.top, not options.asc)
    watch_folder(
        spark, options.folder, store, update_report, options.every
    ).awaitTermination()
    _output_report(build_current_report(store, options.top, not options.asc), options)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tail log files across rotations and show the updated report."""
    store = TableStore(spark, options.store)
    update_report = make_report_updater(options.top, not options.asc)
    tail_logs(
        spark, options.folder, store, update_report, options.every
    ).awaitTermination()
    _output_report(build_current_report(store, options.top, not options.asc), options)


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the new rows of access_lines to a full-text index."""
    added_count = index_lines(
        load_table(spark, options.data_dir, "access_lines"),
        TableStore(spark, options.output),
    )
    print(f"{added_count} lines added")


def _search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find the indexed lines that contain all of the given phrases."""
    matches = search_lines(TableStore(spark, options.store), [options.phrases])
    _show_or_write(matches.drop("search_no").orderBy("line_id"), options)


def _timeline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write access_lines as a single log in chronological order."""
    counts = merge_logs(
        load_table(spark, options.data_dir, "access_lines"), options.output
    )
    print(f"{counts.merged} lines merged, {counts.invalid} malformed ones left out")


def _pseudonymize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a pseudonymized copy of request_archive, keyed by the secret in LOGLOOM_SECRET."""
    if not (secret := os.environ.get("LOGLOOM_SECRET")):
        raise ValueError("set LOGLOOM_SECRET to the secret that keys the pseudonyms")
    write_pseudonymized(
        load_table(spark, options.data_dir, "request_archive"), secret, options.output
    )


def _funnel(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the visitors in request_archive who reach each step of a page funnel."""
    steps = [
        FunnelStep(path.removesuffix("*"), path.endswith("*")) for path in options.steps
    ]
    step_counts = visit_funnel(
        read_site_requests(spark, options.data_dir), steps, options.within
    )
    _show_or_write(step_counts.orderBy("site", "step_no"), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    _show_or_write(
        build_query_catalog()[options.name](spark, options.data_dir), options
    )


def _show_or_write(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        overwrite_output(result, options.output, "parquet")
    else:
        result.show(options.rows, truncate=False)


def _get_spark_session() -> SparkSession:
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = get_session()
        spark.sparkContext.setLogLevel("ERROR")
    return spark


def _output_report(report: DataFrame, options: argparse.Namespace) -> None:
    with cached(report):
        print(format_report(report.first()))
        if options.output:
            write_report(report, options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logloom", description="Access-log analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command("report", _report)
    report.add_argument("paths", nargs="+", help="log files, folders or patterns")
    report.add_argument(
        "--dates-by", choices=GRANULARITIES, default="none", help="none means by second"
    )

    inventory = add_command("inventory", _inventory)
    inventory.add_argument("paths", nargs="+", help="log files, folders or patterns")

    generate = add_command("generate", _generate)
    generate.add_argument("output", help="folder for the log files")
    generate.add_argument("--lines", type=int, default=DEFAULT_LINES)
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument(
        "--end", type=datetime.fromisoformat, help="like 2024-03-18T00:00Z; default now"
    )

    table_jobs = {
        "ingest": _ingest,
        "export": _export,
        "summarize": _summarize,
        "index": _index,
        "timeline": _timeline,
        "pseudonymize": _pseudonymize,
    }
    for name, handler in table_jobs.items():
        job_parser = add_command(name, handler)
        job_parser.add_argument("data_dir", help="folder of Parquet tables")
        job_parser.add_argument("output", help="folder to write to")

    repair = add_command("repair", _repair)
    repair.add_argument("warehouse", help="folder that ingest wrote to")

    try_rules = add_command("try-rules", _try_rules)
    try_rules.add_argument(
        "rules", help="CSV file or folder with the header network,action"
    )
    try_rules.add_argument("data_dir", help="folder of Parquet tables")

    merge = add_command("merge", _merge)
    merge.add_argument("store", help="folder that summarize wrote to")

    watch = add_command("watch", _watch)
    watch.add_argument("folder", help="folder that rotated logs are moved into")
    follow = add_command("follow", _follow)
    follow.add_argument("folder", help="folder that the servers write their logs to")
    for streaming_parser in (watch, follow):
        streaming_parser.add_argument(
            "store", help="folder for the job's tables and progress"
        )
        streaming_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep going, for example every '1 minute'",
        )

    search = add_command("search", _search)
    search.add_argument("store", help="folder that index wrote to")
    search.add_argument("phrases", nargs="+")

    funnel = add_command("funnel", _funnel)
    funnel.add_argument("data_dir", help="folder of Parquet tables")
    funnel.add_argument(
        "steps",
        nargs="+",
        help="paths; one that ends in * stands for all that start so",
    )
    funnel.add_argument(
        "--within",
        type=int,
        default=1800,
        help="seconds from the first step to the last",
    )

    query = add_command("query", _query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:<24}{query_fn.__doc__}"
        for name, query_fn in build_query_catalog().items()
    )
    query.add_argument(
        "name",
        choices=build_query_catalog(),
        metavar="name",
        help="one of the queries below",
    )
    query.add_argument("data_dir", help="folder of Parquet tables")

    for listing_parser in (inventory, try_rules, search, funnel, query):
        listing_parser.add_argument(
            "-o", "--output", help="write the whole result to this folder as Parquet"
        )
        listing_parser.add_argument(
            "--rows", type=int, default=50, help="rows to show without --output"
        )

    for reporting_parser in (report, merge, watch, follow):
        reporting_parser.add_argument(
            "--top", type=int, default=10, help="length of each list (default 10)"
        )
        reporting_parser.add_argument(
            "-o", "--output", help="also save the report as this JSON file"
        )
        sort_order = reporting_parser.add_mutually_exclusive_group()
        sort_order.add_argument(
            "--desc", action="store_true", help="busiest keys first (default)"
        )
        sort_order.add_argument(
            "--asc", action="store_true", help="list the rarest keys instead"
        )
    return parser
