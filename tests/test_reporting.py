"""End-to-end tests for building reports from log files through the library API and the CLI."""

import gzip
import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from logloom import analyze_logs, read_log_lines, save_log_report
from logloom.cli import main
from logloom.jobs.reporting import load_saved_reports, save_host_reports
from logloom.sources.filesystem import StoragePath
from logloom.sources.log_files import log_file_sizes, with_size_totals
from tests.builders import START, at, make_df, make_line_row, log_line, collect_sorted

MORNING_LINES = [
    log_line("10.0.0.1", "04/Mar/2024:09:15:30 +0000"),
    log_line("10.0.0.2", "04/Mar/2024:09:16:30 +0000", status=201),
    log_line("10.0.0.1", "04/Mar/2024:09:17:30 +0000", status=404),
    log_line("10.0.0.3", "04/Mar/2024:09:18:30 +0000", agent="Other/2.0"),
]


@pytest.fixture
def report_of(spark, tmp_path):
    """Return a function that writes lines to a log file with no trailing newline and returns its report."""

    def analyze(lines: list[str], **options: object) -> dict:
        (tmp_path / "access.log").write_bytes("\n".join(lines).encode())
        return (
            analyze_logs(spark, tmp_path / "access.log", **options)
            .first()
            .asDict(recursive=True)
        )

    return analyze


def listed(entries: list[dict]) -> list[tuple]:
    return [(entry["key"], entry["hits"]) for entry in entries]


def test_report_for_valid_log(report_of):
    codes = [{"hits": 2, "key": 200}, {"hits": 1, "key": 201}, {"hits": 1, "key": 404}]
    assert report_of(MORNING_LINES, top=2, dates_by="hour") == {
        "ips": [{"hits": 2, "key": "10.0.0.1"}, {"hits": 1, "key": "10.0.0.2"}],
        "codes": codes[:2],
        "dates": [{"hits": 4, "key": "2024-03-04T09:00:00Z"}],
        "totalRequests": 4,
        "uniqueIps": 3,
        "uniqueUserAgents": 2,
        "statusCodes": codes,
        "userAgents": None,
        "timeRange": {"start": "2024-03-04T09:15:30Z", "end": "2024-03-04T09:18:30Z"},
        "processingStats": {
            "fileSize": len("\n".join(MORNING_LINES)),
            "parseErrors": 0,
        },
    }


def test_malformed_and_blank_lines_count_only_as_parse_errors(report_of):
    report = report_of(
        [
            MORNING_LINES[0],
            "not a request",
            "",
            log_line("10.0.0.9", size="-"),
            MORNING_LINES[1],
        ]
    )
    assert report["totalRequests"] == report["uniqueIps"] == 2
    assert report["processingStats"]["parseErrors"] == 3


@pytest.mark.parametrize("lines", [[], ["first nonsense", "second nonsense"]])
def test_log_without_requests_has_zero_counts_and_null_time_range(report_of, lines):
    report = report_of(lines)
    assert report["ips"] == report["codes"] == report["dates"] == []
    assert (
        report["totalRequests"]
        == report["uniqueIps"]
        == report["uniqueUserAgents"]
        == 0
    )
    assert report["timeRange"] == {"start": None, "end": None}
    assert report["processingStats"]["parseErrors"] == len(lines)


def test_ascending_order_returns_least_frequent_keys(report_of):
    assert listed(report_of(MORNING_LINES, top=2, descending=False)["ips"]) == [
        ("10.0.0.2", 1),
        ("10.0.0.3", 1),
    ]


def test_daily_buckets_use_the_utc_offset_of_each_line(report_of):
    timestamps = [
        "04/Mar/2024:23:30:00 -0500",
        "04/Mar/2024:01:00:00 -0500",
        "05/Mar/2024:04:30:00 +0000",
    ]
    report = report_of(
        [log_line(time=timestamp) for timestamp in timestamps], dates_by="day"
    )
    assert listed(report["dates"]) == [
        ("2024-03-04T00:00:00-05:00", 2),
        ("2024-03-05T00:00:00Z", 1),
    ]
    assert report["timeRange"] == {
        "start": "2024-03-04T01:00:00-05:00",
        "end": "2024-03-05T04:30:00Z",
    }


def test_ties_sort_status_codes_numerically_and_dates_by_offset(report_of):
    cases = [(1000, "+0100"), (99, "+0000"), (200, "-0030"), (7, "-0500")]
    report = report_of(
        [
            log_line(time=f"04/Mar/2024:09:00:00 {offset}", status=code)
            for code, offset in cases
        ]
    )
    assert [entry["key"] for entry in report["codes"]] == [7, 99, 200, 1000]
    assert [entry["key"][19:] for entry in report["dates"]] == [
        "-05:00",
        "-00:30",
        "Z",
        "+01:00",
    ]


def test_report_is_independent_of_input_partitioning(report_of, configure):
    lines = [
        log_line(f"10.0.0.{n % 15}", at(n * 7), agent=f"é{n % 4}") for n in range(500)
    ]
    baseline = report_of(lines)
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    assert report_of(lines) == baseline
    assert (baseline["totalRequests"], baseline["uniqueIps"], len(baseline["ips"])) == (
        500,
        15,
        10,
    )


@pytest.mark.parametrize("options", [{"top": 0}, {"top": -3}, {"dates_by": "week"}])
def test_invalid_options_raise_before_reading_input(spark, options):
    with pytest.raises(ValueError):
        analyze_logs(spark, "nowhere", **options)


@pytest.mark.parametrize("reader", [analyze_logs, read_log_lines, log_file_sizes])
@pytest.mark.parametrize("name", ["gone.log", "*.log"])
def test_missing_path_raises(spark, tmp_path, reader, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        reader(spark, [tmp_path, tmp_path / name])


def test_read_log_lines_preserves_content_and_deduplicates_overlapping_paths(
    spark, tmp_path
):
    lines = ["plain", "", "inner\rreturn\r", ' "é" ', "plain", "x" * 100_000]
    (tmp_path / "old").mkdir()
    (tmp_path / "a.log").write_bytes("\n".join(lines).encode())
    (tmp_path / "old" / "b.log.gz").write_bytes(gzip.compress(b"zipped\n\n"))
    lines_df = read_log_lines(spark, [tmp_path, tmp_path / "a.log", tmp_path / "*.log"])
    assert Counter(row.raw_line for row in lines_df.collect()) == Counter(
        [*lines, "zipped", ""]
    )


def test_report_tolerates_invalid_utf8(spark, tmp_path):
    # Deliberately corrupted: a Latin-1 URI, and the start of a binary handshake.
    latin1_line = log_line(request="GET /é HTTP/1.1").encode("latin-1")
    (tmp_path / "a.log").write_bytes(latin1_line + b"\n\x16\x03\xff")
    report = analyze_logs(spark, tmp_path).first()
    assert (report.totalRequests, report.processingStats.parseErrors) == (1, 1)


def test_file_sizes_count_bytes_and_include_empty_and_same_size_files(spark, tmp_path):
    for name, content in {
        "a.log": "é\n",
        "b é%.log": "xy\n",
        "empty one.log": "",
    }.items():
        (tmp_path / name).write_bytes(content.encode())
    sizes = with_size_totals(log_file_sizes(spark, [tmp_path, tmp_path / "a.log"]))
    assert collect_sorted(sizes.select("size_bytes", "total_bytes")) == [
        (0, 6),
        (3, 6),
        (3, 6),
    ]


def test_save_log_report_overwrites_a_single_indented_json_file(
    spark, tmp_path, report_of
):
    output = tmp_path / "report.json"
    for lines in (MORNING_LINES, []):
        report = report_of(lines)
        save_log_report(spark, tmp_path / "access.log", output)
        assert json.loads(output.read_text()) == report
        assert output.read_text().startswith('{\n  "ips"')


def test_interrupted_save_leaves_previous_report_intact(spark, tmp_path, monkeypatch):
    def write_partial_and_fail(path: StoragePath, text: str) -> None:
        path.write_bytes(text[:20].encode())
        raise InterruptedError

    (tmp_path / "a.log").write_text(log_line())
    (tmp_path / "report.json").write_text("{}")
    monkeypatch.setattr(StoragePath, "write_text", write_partial_and_fail)
    with pytest.raises(InterruptedError):
        save_log_report(spark, tmp_path / "a.log", tmp_path / "report.json")
    assert (tmp_path / "report.json").read_text() == "{}"
    assert len(list(tmp_path.iterdir())) == 2


def test_host_reports_overwrite_previous_output_and_include_idle_hosts(spark, tmp_path):
    hosts = make_df(spark, "web_hosts", [(9, "idle", None)])
    for host_id in (1, 2):
        lines = make_df(
            spark, "access_lines", [make_line_row(1, log_line(), host_id=host_id)]
        )
        reports = save_host_reports(lines, hosts, tmp_path)
        assert collect_sorted(reports.select("host_id", "totalRequests")) == [
            (host_id, 1),
            (9, 0),
        ]
    [report_file] = tmp_path.glob("host_id=9/part-*")
    assert json.loads(report_file.read_text())["timeRange"] == {
        "start": None,
        "end": None,
    }


def test_malformed_saved_reports_are_quarantined_with_raw_text(spark, tmp_path):
    texts = [
        '{"totalRequests": 3}',
        '{"totalRequests": "3"}',
        '{"totalRequests": 3} {}',
        None,
    ]
    saved_df = make_df(
        spark,
        "saved_reports",
        [(n, 1, START, 10, True, "none", t) for n, t in enumerate(texts)],
    )
    parsed_df, quarantine_df = load_saved_reports(saved_df, tmp_path)
    assert collect_sorted(
        parsed_df.select("report_id", "total_requests", "ip_entries")
    ) == [(0, 3, None)]
    assert (
        collect_sorted(quarantine_df.select("report_id", "report_text"))
        == list(enumerate(texts))[1:]
    )


def test_cli_generates_a_log_and_reports_on_it(spark, tmp_path, capsys):
    logs_dir = str(tmp_path / "logs")
    output = tmp_path / "report.json"
    assert (
        main(["generate", logs_dir, "--lines", "2000", "--end", "2024-03-18T00:00Z"])
        == 0
    )
    assert (
        main(
            [
                "report",
                logs_dir,
                "--top",
                "3",
                "--asc",
                "--dates-by",
                "hour",
                "-o",
                str(output),
            ]
        )
        == 0
    )
    report = json.loads(output.read_text())
    assert (
        report["totalRequests"],
        report["uniqueIps"],
        report["uniqueUserAgents"],
    ) == (2000, 8, 3)
    least_frequent = report["ips"][0]
    assert (
        f"   1 {least_frequent['hits']:>11}  {least_frequent['key']}"
        in capsys.readouterr().out
    )


def test_cli_returns_exit_code_one_on_failure(spark, tmp_path, capsys):
    (tmp_path / "a.log").write_text(log_line())
    assert main(["report", str(tmp_path / "gone.log")]) == 1
    assert main(["report", str(tmp_path), "--top", "0"]) == 1
    assert (
        main(["report", str(tmp_path), "-o", str(tmp_path / "a.log" / "report.json")])
        == 1
    )
    assert main(["merge", str(tmp_path / "gone")]) == 1
    assert capsys.readouterr().err.count("logloom: ") == 4


def test_cli_runs_table_jobs(spark, awkward_dir, tmp_path, capsys):
    for job in ("ingest", "export", "summarize"):
        assert main([job, awkward_dir, str(tmp_path / job)]) == 0
        assert any((tmp_path / job).rglob("part-*"))
    assert main(["merge", str(tmp_path / "summarize")]) == 0
    assert "10.0.0.1" in capsys.readouterr().out
    assert main(["repair", str(tmp_path / "ingest")]) == 0
    assert any((tmp_path / "ingest" / "table=recovered").rglob("part-*"))


def test_cli_lists_files_and_dry_runs_access_rules(
    spark, awkward_dir, tmp_path, capsys
):
    (tmp_path / "_rules.csv").write_text("network,action\n10.0.0.0/9,deny\n")
    assert main(["inventory", str(tmp_path)]) == 0
    assert "_rules.csv" in capsys.readouterr().out
    rules_path = (tmp_path / "_rules.csv").rename(tmp_path / "rules.csv")
    assert main(["try-rules", str(rules_path), awkward_dir]) == 0
    assert "10.0.0.0/9|deny" in capsys.readouterr().out


def test_cli_watch_processes_only_new_files(spark, tmp_path):
    logs_dir = tmp_path / "logs"
    output = tmp_path / "report.json"
    logs_dir.mkdir()
    for file_number in (1, 2):
        (logs_dir / f"{'_' * (file_number - 1)}access.log.{file_number}").write_text(
            "\n".join(MORNING_LINES)
        )
        assert (
            main(["watch", str(logs_dir), str(tmp_path / "store"), "-o", str(output)])
            == 0
        )
        assert json.loads(output.read_text())["totalRequests"] == 4 * file_number


def test_cli_runs_search_timeline_follow_funnel_and_pseudonymize(
    spark, awkward_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.delenv("LOGLOOM_SECRET", raising=False)
    assert main(["pseudonymize", awkward_dir, str(tmp_path / "refused")]) == 1
    # Dummy secret used only for testing.
    monkeypatch.setenv("LOGLOOM_SECRET", "made-up")
    for job in ("index", "timeline", "pseudonymize"):
        assert main([job, awkward_dir, str(tmp_path / job)]) == 0
        assert any((tmp_path / job).rglob("part-*"))
    commands = {
        "10.0.0.1 ": ["search", str(tmp_path / "index"), "10.0.0.1", "get"],
        "Malformed lines  0": [
            "follow",
            str(tmp_path / "timeline"),
            str(tmp_path / "store"),
        ],
        "conversion": ["funnel", awkward_dir, "/", "/*", "--within", "60"],
    }
    for expected, arguments in commands.items():
        assert main(arguments) == 0
        assert expected in capsys.readouterr().out


def test_cli_runs_catalog_query(spark, awkward_dir, tmp_path, capsys):
    assert main(["query", "top_ips", awkward_dir]) == 0
    assert "10.0.0.1" in capsys.readouterr().out
    assert main(["query", "top_ips", awkward_dir, "-o", str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path)).count() == 10
