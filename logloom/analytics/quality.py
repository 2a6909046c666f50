"""Log data quality checks: malformed, duplicate and late lines, and export round-trip failures."""

from pyspark.sql import DataFrame

from logloom.functions.log_format import format_log_field, log_line
from logloom.functions.sql import extend, named_columns
from logloom.functions.times import HOUR
from logloom.operators.joins import null_safe_join
from logloom.operators.parsing import REQUEST_COLUMNS, parse_lines, valid_requests
from logloom.operators.percentiles import percentiles_from_counts
from logloom.sources.scratch import materialize


def parse_health(
    lines: DataFrame, log_files: DataFrame, late_after_seconds: int = HOUR
) -> DataFrame:
    """Count the malformed, duplicate and late lines in each log file.

    A line is late if it was shipped more than ``late_after_seconds`` after its request. Catalogued files
    with no lines get zero counts, which reveals servers that have stopped logging.
    """
    is_late = (
        f"unix_micros(shipped_at) - unix_micros(ts) > {late_after_seconds * 1_000_000}"
    )
    # Duplicates share a reject reason, so the distinct counts per reason sum to the file's distinct count.
    per_reason = (
        extend(parse_lines(lines), is_late=is_late)
        .groupBy("file_id", "reject_reason")
        .agg(
            *named_columns(
                lines="count(*)",
                originals="count(DISTINCT line_id)",
                late="count_if(is_late)",
            )
        )
    )
    rejected_filter = "FILTER (WHERE reject_reason IS NOT NULL)"
    per_file = per_reason.groupBy("file_id").agg(
        *named_columns(
            lines="sum(lines)",
            originals="sum(originals)",
            rejected=f"sum(lines) {rejected_filter}",
            top_reason=f"(min(struct(-lines, reject_reason)) {rejected_filter}).reject_reason",
            late="sum(late)",
        )
    )
    return per_file.join(log_files, "file_id", "full").select(
        "file_id",
        "file_name",
        *named_columns(
            line_count="coalesce(lines, 0)",
            repeated_lines="coalesce(lines - originals, 0)",
            rejected_lines="coalesce(rejected, 0)",
            reject_rate="rejected_lines / lines",
            top_reason="top_reason",
            late_lines="coalesce(late, 0)",
        ),
    )


def shipping_delays(lines: DataFrame) -> DataFrame:
    """Compute each server's log shipping latency in whole seconds.

    The latency shows how long late data can still change a live metric. Percentiles are exact and use
    deduplicated valid lines. ``early_lines`` counts lines shipped before their own timestamp, which
    means that the server's clock is ahead.
    """
    delays = valid_requests(lines).selectExpr(
        "line_id", "host_id", "unix_seconds(shipped_at) - unix_seconds(ts) AS amount"
    )
    counts = materialize(
        delays.distinct()
        .groupBy("host_id", "amount")
        .agg(*named_columns(copies="count(*)"))
    )
    totals = counts.groupBy("host_id").agg(
        *named_columns(
            line_count="sum(copies)",
            early_lines="sum(IF(amount < 0, copies, 0))",
            max_seconds="max(amount)",
        )
    )
    percentiles = percentiles_from_counts(
        counts, ["host_id"], median_seconds=50, p95_seconds=95, p99_seconds=99
    )
    return null_safe_join(totals, percentiles, ["host_id"])


def find_round_trip_failures(requests: DataFrame) -> DataFrame:
    """Return the requests that are rejected or altered when exported as log lines and parsed again.

    The log format has no escaping, so a space or a quote inside a field breaks it. ``outcome`` is
    ``rejected``, with the reject reason as ``detail``, or ``changed``, with the first mismatched column.
    """
    compared_columns = [column for column in REQUEST_COLUMNS if column != "ts_local"]
    expected_fields = ", ".join(
        f"{format_log_field(column)} AS {column}" for column in compared_columns
    )
    exported = _add_optimizer_barrier(
        requests.select(
            "request_id",
            *named_columns(raw_line=log_line(), sent=f"struct({expected_fields})"),
        )
    )
    mismatch_cases = " ".join(
        f"WHEN {column} != sent.{column} THEN '{column}'" for column in compared_columns
    )
    outcomes = parse_lines(exported, clean=True).selectExpr(
        "request_id",
        "IF(reject_reason IS NULL, 'changed', 'rejected') AS outcome",
        f"coalesce(reject_reason, CASE {mismatch_cases} END) AS detail",
    )
    return _add_optimizer_barrier(outcomes).filter("detail IS NOT NULL")


def _add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass the rows unchanged through a generator expression that acts as an optimizer barrier.

    This blocks predicate pushdown, which would repeat the parse inside the filter. Codegen also starts
    a new Java method here; formatting and parsing in a single method are too large for the JVM to compile.
    """
    return df.selectExpr("inline(array(struct(*)))")
