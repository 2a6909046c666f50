"""Tests for parsing complete log lines. The malformed lines are synthetic."""

from datetime import UTC, datetime

from logloom.operators.parsing import (
    REQUEST_COLUMNS,
    parse_lines,
    rejected_lines,
    valid_requests,
)
from tests.builders import make_df, make_lines_df, log_line, collect_sorted

REJECT_REASON_CASES = {
    None: "empty_line",
    "": "empty_line",
    "   ": "empty_line",
    "\r": "bad_ip",
    log_line().replace(" ", "\t"): "bad_ip",
    log_line(ip="proxy.example"): "bad_ip",
    log_line(ip="10.0.0.1x"): "bad_ip",
    log_line(ip="1:" * 5_000): "bad_ip",
    log_line(time="yesterday"): "bad_date",
    log_line(time="31/Feb/2024:09:15:30 +0000"): "bad_date",
    log_line(time="04/Mar/2024:09:15:30 +00000"): "bad_date",
    log_line(request="-"): "bad_status",
    log_line(request="GET /two words HTTP/1.1"): "bad_status",
    log_line(status="ok"): "bad_status",
    log_line(status=65_536, size="-"): "bad_status",
    log_line(size="-"): "bad_bytes",
    log_line(size=2**32): "bad_bytes",
    log_line(status="007", size=2**32 - 1): None,
    log_line(request=f"GET /{'x' * 500_000} HTTP/1.1"): None,
    log_line() + "\r": None,
}


def test_valid_line_preserves_raw_field_values(spark):
    line = log_line(
        "2001:DB8:0::7", "04/Mar/2024:23:15:30 -0500", agent="Reader/1.0 (Desk)"
    )
    utc_ts = datetime(2024, 3, 5, 4, 15, 30, tzinfo=UTC)
    local_ts = datetime(2024, 3, 4, 23, 15, 30)
    request_fields = (
        '"GET',
        "/shelf",
        'HTTP/1.1"',
        200,
        512,
        '"https://a.example/"',
        '"Reader/1.0',
    )
    variants = [line, f"  {line.replace(' ', '   ')}", f"{line} and more"]
    parsed = parse_lines(make_lines_df(spark, variants)).select(
        *REQUEST_COLUMNS, "reject_reason"
    )
    assert (
        collect_sorted(parsed)
        == [("2001:db8::7", "-", utc_ts, local_ts, -300, *request_fields, None)] * 3
    )


def test_reject_reason_is_the_first_failed_check(spark):
    lines = make_lines_df(spark, REJECT_REASON_CASES)
    assert (
        dict(collect_sorted(parse_lines(lines).select("raw_line", "reject_reason")))
        == REJECT_REASON_CASES
    )
    rejects = dict(
        collect_sorted(rejected_lines(lines).select("raw_line", "reject_reason"))
    )
    assert rejects == {
        line: reason for line, reason in REJECT_REASON_CASES.items() if reason
    }
    assert valid_requests(lines).count() == len(REJECT_REASON_CASES) - len(rejects)


def test_truncated_line_reports_the_missing_field(spark):
    tokens = log_line().split(" ")
    parsed = parse_lines(
        make_lines_df(spark, [" ".join(tokens[:count]) for count in range(13)])
    )
    assert [
        reason
        for _, reason in collect_sorted(parsed.select("line_id", "reject_reason"))
    ] == [
        *("empty_line", "missing_user", "missing_user", "bad_date", "bad_date"),
        *(
            "missing_method",
            "missing_uri",
            "missing_protocol",
            "bad_status",
            "bad_bytes",
        ),
        *("missing_referrer", "missing_user_agent", None),
    ]


def test_rejected_line_has_null_request_columns(spark):
    rejected = parse_lines(
        make_lines_df(spark, REJECT_REASON_CASES), clean=True
    ).filter("reject_reason IS NOT NULL")
    assert set(collect_sorted(rejected.select(*REQUEST_COLUMNS))) == {
        (None,) * len(REQUEST_COLUMNS)
    }


def test_clean_mode_strips_quotes_and_returns_full_user_agent(spark):
    agents = {
        '"Reader/1.0  (Desk; x)" "extra"': "Reader/1.0  (Desk; x)",
        '"never closed \r\r': "never closed \r",
        "bare\r word": "bare",
        'bare "quoted"': "bare",
        '""': "",
        '"': "",
    }
    prefix = log_line().removesuffix('"Reader/1.0"')
    cleaned = valid_requests(
        make_lines_df(spark, [prefix + raw_agent for raw_agent in agents]), clean=True
    )
    assert collect_sorted(
        cleaned.select("line_id", "method", "protocol", "referrer", "user_agent")
    ) == [
        (line_id, "GET", "HTTP/1.1", "https://a.example/", agent)
        for line_id, agent in enumerate(agents.values())
    ]


def test_parses_custom_input_column_and_passes_other_columns_through(spark):
    df = make_df(spark, "`the line` STRING, origin INT", [(log_line(), 7)])
    parsed = parse_lines(df, "the line")
    assert parsed.columns == ["the line", "origin", *REQUEST_COLUMNS, "reject_reason"]
    assert collect_sorted(parsed.select("origin", "status")) == [(7, 200)]


def test_filter_on_parsed_fields_does_not_fail_on_malformed_lines(spark):
    requests = valid_requests(make_lines_df(spark, REJECT_REASON_CASES))
    assert (
        requests.filter("ts IS NOT NULL AND ip = '10.0.0.1' AND status = 7").count()
        == 1
    )
