"""Tests for writing the merged log files and reading them back."""

from datetime import timedelta, timezone

import pytest

from logloom.functions.sql import literal
from logloom.jobs.timeline import merge_logs, read_timeline
from tests.builders import (
    at,
    make_df,
    make_line_row,
    make_lines_df,
    log_line,
    collect_sorted,
)
from tests.comparison import count_rows_read


def test_output_is_sorted_by_timestamp_across_files_despite_skew(spark, tmp_path):
    def make_line(line_id: int) -> tuple:
        ts = at(line_id * 37 % 50 if line_id % 3 == 0 else 20)
        local_ts = ts.astimezone(timezone(timedelta(hours=line_id % 9 - 4)))
        return (
            ts,
            -line_id % 4,
            line_id,
            f" {log_line(time=local_ts, size=line_id % 100)} \r",
        )

    lines = [make_line(line_id) for line_id in range(600)]
    rows = [
        make_line_row(line_id, raw_line, host_id=host_id)
        for _, host_id, line_id, raw_line in lines
    ]
    rows += [
        *rows[:50],
        make_line_row(600, None),
        make_line_row(601, "junk"),
        make_line_row(601, "junk"),
    ]
    assert merge_logs(make_df(spark, "access_lines", rows), tmp_path) == (600, 2)

    file_contents = [path.read_bytes() for path in sorted(tmp_path.glob("part-*"))]
    assert b"".join(file_contents).decode() == "".join(
        f"{raw_line}\n" for *_, raw_line in sorted(lines)
    )
    assert max(content.count(b"\n") for content in file_contents) < 250
    assert collect_sorted(read_timeline(spark, tmp_path)) == [
        (n, row[0], row[3]) for n, row in enumerate(sorted(lines), 1)
    ]


def test_range_partitions_single_timestamp_evenly_without_extra_full_scan(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 6)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    raw_line_expr = f"{literal(log_line())} || ' ' || id AS raw_line"
    lines_df = spark.range(60_000).selectExpr(
        "id * id AS line_id", "1L AS host_id", raw_line_expr
    )
    assert (
        count_rows_read(spark, lambda: merge_logs(lines_df, tmp_path)) < 2.25 * 60_000
    )

    lines_per_file = [
        path.read_text().splitlines() for path in sorted(tmp_path.glob("part-*"))
    ]
    assert [
        int(line.split()[-1]) for file_lines in lines_per_file for line in file_lines
    ] == list(range(60_000))
    assert max(map(len, lines_per_file)) < 11_500


@pytest.mark.parametrize("partitions", [1, 5, 300])
def test_sorts_null_keys_first_and_keeps_distinct_rows_with_same_id(
    spark, tmp_path, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    ids = [None, -(2**63), 0, 2**63 - 1]
    sort_keys = [
        (second, host_id, line_id)
        for second in (-2e9, 0)
        for host_id in ids
        for line_id in ids
    ]
    rows = [
        make_line_row(line_id, log_line(time=at(second), size=size), host_id=host_id)
        for size, (second, host_id, line_id) in enumerate(sort_keys)
    ]
    assert merge_logs(make_df(spark, "access_lines", rows[::-1] * 2), tmp_path) == (
        32,
        0,
    )
    assert [
        raw_line for *_, raw_line in collect_sorted(read_timeline(spark, tmp_path))
    ] == [row["raw_line"] for row in rows]


@pytest.mark.parametrize("lines", [[], [None, "", "junk"]])
def test_merged_log_is_empty_without_valid_lines(spark, tmp_path, lines):
    assert merge_logs(make_lines_df(spark, lines), tmp_path) == (0, len(lines))
    assert collect_sorted(read_timeline(spark, tmp_path)) == []
