"""Tests for batch jobs with reruns, overlapping batches, late-arriving lines and interruptions."""

import pytest

from logloom.analytics.clients import detect_scanners
from logloom.jobs import ingest, repair
from logloom.jobs.export import export_logs
from logloom.operators.parsing import valid_requests
from logloom.operators.summaries import audit_stored_summaries
from logloom.sources.log_files import read_log_lines
from tests.builders import (
    START,
    at,
    make_df,
    make_line_row,
    log_line,
    make_request_row,
    collect_sorted,
)

DAY = 86_400


def stop(*_: object) -> None:
    raise InterruptedError


def read_ingested_ids(spark, warehouse, table: str) -> list[int]:
    return [
        line_id
        for (line_id,) in collect_sorted(
            ingest.read_ingested(spark, warehouse, table).select("line_id")
        )
    ]


def test_ingest_deduplicates_overlapping_batches_and_partitions_by_event_date(
    spark, tmp_path
):
    first_batch = [
        make_line_row(1, log_line()),
        make_line_row(1, log_line()),
        make_line_row(2, log_line()),
        make_line_row(3, None),
    ]
    late_batch = [
        make_line_row(4, log_line(), shipped_at=at(5 * DAY)),
        make_line_row(5, log_line(time=at(5 * DAY))),
    ]
    for batch in (
        first_batch,
        first_batch + late_batch + [make_line_row(6, "junk")],
        late_batch,
    ):
        ingest.ingest_lines(make_df(spark, "access_lines", batch), tmp_path)
    assert read_ingested_ids(spark, tmp_path, ingest.REQUESTS) == [1, 2, 4, 5]
    assert (
        spark.read.parquet(f"{tmp_path}/table=requests/utc_day=2024-03-04").count() == 3
    )
    quarantine_df = ingest.read_ingested(spark, tmp_path, ingest.QUARANTINE)
    assert collect_sorted(
        quarantine_df.select("line_id", "raw_line", "reject_reason")
    ) == [
        (3, None, "empty_line"),
        (6, "junk", "bad_ip"),
    ]


def test_analytics_run_directly_on_ingested_table(spark, tmp_path):
    scan_rows = [
        make_line_row(n, log_line(request=f"GET /{n} HTTP/1.1", status=404))
        for n in range(10)
    ]
    ingest.ingest_lines(make_df(spark, "access_lines", scan_rows), tmp_path)
    scanners_df = detect_scanners(ingest.read_ingested(spark, tmp_path))
    assert collect_sorted(scanners_df.select("ip", "utc_day", "missing_paths")) == [
        ("10.0.0.1", START.date(), 10)
    ]


def test_rerun_completes_partially_written_ingest(spark, tmp_path):
    rows = [make_line_row(day, log_line(time=at(day * DAY))) for day in range(4)] + [
        make_line_row(9, "junk")
    ]
    ingest.ingest_lines(make_df(spark, "access_lines", rows), tmp_path)
    for file in [
        *tmp_path.glob("*=requests/*-03-05/*/part-*"),
        *tmp_path.glob("*=quarantine/*/*/part-*"),
    ]:
        file.unlink()
    assert read_ingested_ids(spark, tmp_path, ingest.REQUESTS) == [0, 2, 3]
    ingest.ingest_lines(make_df(spark, "access_lines", rows), tmp_path)
    assert read_ingested_ids(spark, tmp_path, ingest.REQUESTS) == [0, 1, 2, 3]
    assert read_ingested_ids(spark, tmp_path, ingest.QUARANTINE) == [9]


def test_uncommitted_files_from_killed_ingest_are_excluded(spark, tmp_path):
    lines_df = make_df(spark, "access_lines", [make_line_row(1, log_line())])
    ingest.ingest_lines(lines_df, tmp_path)
    # Hadoop stages the output of a completed task here until the job commits.
    staging_dir = tmp_path / "_temporary/0/task_202403040000000000_0001_m_000000"
    staging_dir.mkdir(parents=True)
    (tmp_path / "table=requests").rename(staging_dir / "table=requests")
    ingest.ingest_lines(lines_df, tmp_path)
    assert read_ingested_ids(spark, tmp_path, ingest.REQUESTS) == [1]


def test_quarantine_repair_is_idempotent(spark, tmp_path):
    line_prefix = "::FFFF:a00:1 - ann [04/Mar/2024:01:00:00 +0100]"
    raw_lines = [
        f'{line_prefix} " GET  /a b  HTTP/1.1" 200 - "-" "A/1 (x)" more',
        f'{line_prefix}  "hello " 400 0 \r',
    ]
    raw_lines += [f'{line_prefix} "GET / HTTP/1.1" 200 5 "-"', None, log_line()]
    rows = [
        make_line_row(line_id, raw_line) for line_id, raw_line in enumerate(raw_lines)
    ]
    for batch in (rows[:1], rows):
        ingest.ingest_lines(make_df(spark, "access_lines", batch), tmp_path)
        repair.repair_lines(
            ingest.read_ingested(spark, tmp_path, ingest.QUARANTINE), tmp_path
        )
    common_fields = (1, "::ffff:10.0.0.1", "ann", START, 60)
    assert collect_sorted(repair.read_repaired(spark, tmp_path)) == [
        (
            0,
            *common_fields,
            "GET",
            "/a b",
            "HTTP/1.1",
            200,
            None,
            None,
            "A/1 (x)",
            "bad_status",
        ),
        (1, *common_fields, "", "hello ", "", 400, 0, None, None, "bad_bytes"),
    ]
    unrecovered_df = repair.read_repaired(spark, tmp_path, repair.UNRECOVERED)
    assert collect_sorted(unrecovered_df.select("line_id", "raw_line")) == [
        (2, raw_lines[2]),
        (3, None),
    ]


def test_export_round_trips_and_overwrites_previous_output(spark, tmp_path):
    export_logs(
        make_df(spark, "request_archive", [make_request_row(0, host_id=9)]), tmp_path
    )
    text_fields = {
        "remote_user": "ann",
        "referrer": "",
        "user_agent": "Reader/1.0 (é; x)",
        "uri": "/é?q=1",
    }
    rows = [
        make_request_row(
            n, n * 9_999, host_id=n % 2, utc_offset_min=n * 30 - 90, **text_fields
        )
        for n in range(6)
    ]
    requests_df = make_df(spark, "request_archive", rows)
    export_logs(requests_df, tmp_path)
    expected_df = requests_df.drop("request_id", "host_id")
    actual_df = valid_requests(read_log_lines(spark, tmp_path), clean=True)
    assert collect_sorted(actual_df.select(*expected_df.columns)) == collect_sorted(
        expected_df
    )
    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("host_id=*")
    ) == ["host_id=0", "host_id=1"]
