"""Generators for small edge-case tables. All data is synthetic, and much of it is deliberately malformed."""

import json
from datetime import date
from random import Random

from tests.builders import at, make_line_row, make_request_row

DAY = 86_400
SITES = {
    1: "a.example",
    2: "a.example",
    3: "b.example",
    4: None,
    5: "idle.example",
    6: "c.example:8080",
}
HOST_IDS = [1, 1, 2, 3, 4, 6, 99]

# Space-separated (valid, invalid) tokens for each field of a log line.
_TOKENS = [
    (
        "10.0.0.1 10.0.0.1 10.0.0.2 10.0.1.9 0.0.0.0 255.255.255.255 :: ::1 1:: ::ffff:10.0.0.1 ::FFFF:a00:1"
        " 0:0:0:0:0:ffff:: ::10.0.0.1 2001:DB8::1 2001:0db8:0:0:0:0:0:1 fe80::1%Eth0 fe80::1%a%b:c.d"
        " 1:0:0:2:0:0:0:3 1:0:0:2:0:0:3:4 1:2:3:4:5:6:7:: 0:0:5::1 0:5::1 1:2:3:4:5:6:1.2.3.4",
        "01.2.3.4 1.2.3 256.1.1.1 1.2.3.4%z ::% 1::2::3 1:2:3:4:5:6:7::8 ::: [::1]"
        " host.example \ufeff1.2.3.4",
    ),
    ("- id", ""),
    ('- ann "q" é', ""),
    (
        "[10/Mar/2024:02:30:00 [10/mar/2024:2:30:00 10/MAR/2024:02:59:59 [[29/Feb/2024:23:59:59"
        " ]03/Nov/2024:01:30:00 [31/Dec/1969:23:59:59 [01/Jan/1970:00:00:00 [29/Feb/2000:12:00:00",
        "[29/Feb/2023:00:00:00 [29/Feb/1900:00:00:00 [31/Apr/2024:00:00:00 [1/Mar/2024:00:00:00"
        " [10/Mar/2024:24:00:00 [10/Mar/2024:00:00:60 [10/March/2024:00:00:00 [10/Mar/2024:00:00:00.5",
    ),
    (
        "+0000] -0000] +0530] -0330]] -0030 +1800] -1800[",
        "+1801] +0060] Z] +05:30] 0000]",
    ),
    ('"GET "POST GET ""', ""),
    ("/ /a?b /é /\t", ""),
    ('HTTP/1.1" HTTP/2 " ""', ""),
    (
        "200 200 404 500 503 0 65535 0000000000000000000000099",
        "65536 +200 -1 2e2 ２００ 200\r",
    ),
    ("0 17 4294967295 00042", "- 4294967296 99999999999999999999999 1.0"),
    ('"-" " "" "https://a.example/" x', ""),
    (
        '"A/1" "A/1 "a/1" "-" "" " bare bare\r "A/1"\r "A\r "é\u2028 "\U0001f600" "\uffff"',
        "",
    ),
]
_LINE_SUFFIXES = ["", "", "", ' (x;  y)"', ' more" extra', "  ", "\r", " tail\r"]


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    return {
        "access_lines": _with_duplicates(
            rng, [_line(rng, line_id) for line_id in range(-70, 1500)]
        ),
        "log_files": [
            (file_id, 1, f"{file_id}.log", date(2024, 3, 4)) for file_id in (1, 2, 50)
        ],
        "web_hosts": [
            (host_id, f"web{host_id}", site) for host_id, site in SITES.items()
        ],
        "request_archive": [
            _random_request(rng, request_id)
            for request_id in rng.sample(range(-50, 2500), 2000)
        ],
        "client_labels": [
            ("10.0.0.1", True, False),
            ("10.0.0.2", None, False),
            ("10.9.9.9", False, True),
        ],
        "summary_totals": _with_duplicates(
            rng, [_totals(rng, summary_id) for summary_id in range(12)]
        ),
        "summary_hits": _with_duplicates(rng, _random_summary_hits(rng)),
        "saved_reports": [
            _random_saved_report(rng, report_id) for report_id in range(200)
        ],
        "counter_changes": _with_duplicates(
            rng,
            [_random_counter_change(rng, change_id) for change_id in range(-70, 200)],
        ),
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 5)


def _line(rng: Random, line_id: int) -> dict:
    token_pools = (
        invalid if invalid and rng.random() < 0.06 else valid
        for valid, invalid in _TOKENS
    )
    tokens = [rng.choice(pool.split(" ")) for pool in token_pools]
    if rng.random() < 0.4:
        tokens[0] = ".".join(
            str(rng.randrange(upper_bound)) for upper_bound in (3, 40, 40, 256)
        )
    if rng.random() < 0.1:
        del tokens[rng.randrange(12) :]
    indent = rng.choice(["", "", " "])
    separator = rng.choice([" ", " ", "  "])
    raw_line = indent + separator.join(tokens) + rng.choice(_LINE_SUFFIXES)
    return make_line_row(
        line_id,
        None if rng.random() < 0.02 else raw_line,
        host_id=rng.choice(HOST_IDS),
        file_id=rng.choice([1, 2, 3, -4, 2**40]),
        shipped_at=at(rng.choice([0, 6 * DAY + 12_600, 6 * DAY + 12_600.001, 9 * DAY])),
    )


def _random_request(rng: Random, request_id: int) -> dict:
    paths = [
        "/",
        "/",
        "/a",
        "/A",
        "/é",
        "/\uffff",
        "/\U0001f600",
        f"/p/{rng.randrange(40)}",
    ]
    uris = [
        *paths,
        "/a?x#y",
        "/a#y?x",
        "?q",
        "",
        "*",
        "/a b",
        '/q"',
        "/static/s.css",
        "/svc/x",
        "/files",
    ]
    host_id = rng.choice(HOST_IDS)
    site_url = f"{rng.choice(['https://', 'HTTP://'])}{(SITES.get(host_id) or 'x.example').upper()}"
    other_referrers = [
        None,
        "",
        "-",
        "http://",
        "http:///a",
        "ftp://a.example/",
        "https://É.example?x",
    ]
    other_referrers += [site_url, f"{site_url}#/a"]
    base_seconds = rng.choice(
        [0, 1_800, 3_600, DAY, 3 * DAY, 6 * DAY + 7 * 3_600, 15 * DAY, -20 * DAY]
    )
    return make_request_row(
        request_id,
        base_seconds
        + rng.choice([0, 0, -1, -59, 59, 60, 600, 1_801, rng.randrange(-2_000, 2_000)]),
        host_id=host_id,
        ip=rng.choice(
            ["10.0.0.1", "10.0.0.1", "10.0.0.2", "::1", f"10.0.1.{rng.randrange(200)}"]
        ),
        remote_user=rng.choice(
            [None] * 6 + ["", "-", "10.0.0.2", "a b", f"u{rng.randrange(150)}"]
        ),
        utc_offset_min=rng.choice([0, 330, -210, -30, 1080, -1080]),
        method=rng.choice(["GET"] * 8 + ["", "get", "A B"]),
        uri=rng.choice(uris),
        protocol=rng.choice(["HTTP/1.1"] * 8 + ["", 'x"']),
        status=rng.choice([200, 304, 404, 404, 404, 404, 410, 500, 599, 600, 0, 65535]),
        resp_bytes=rng.choice(
            [None, 0, 65_535, 65_536, 2**32 - 1, rng.randrange(2**20)]
        ),
        referrer=(
            site_url + rng.choice(paths)
            if rng.random() < 0.6
            else rng.choice(other_referrers)
        ),
        user_agent=rng.choice(
            [None, None, "A/1 (x)", "A/1 (x)", "", 'say "hi"', " ", "cr\r"]
        ),
    )


def _totals(rng: Random, summary_id: int) -> tuple:
    first_ts, last_ts = rng.choice([(None, None), (at(0), at(50)), (at(0), at(90))])
    utc_offsets = rng.choices([None, 60, -210], k=2)
    request_count = rng.choice([0, 3])
    size = rng.choice([None, 9])
    return (
        summary_id,
        1,
        request_count,
        summary_id,
        first_ts,
        utc_offsets[0],
        last_ts,
        utc_offsets[1],
        size,
    )


def _random_summary_hits(rng: Random) -> list[tuple]:
    zones = ("Z", "+05:30", "-03:30", "-00:30")
    keys_by_dimension = {
        "ips": ["10.0.0.1", "::1", *(f"10.0.1.{host}" for host in range(12))],
        "codes": ["0", "99", "200", "1000", "65535"],
        "dates": [
            f"2024-03-10T0{hour}:00:00{zone}" for hour in "123" for zone in zones
        ],
        "agents": ['"A/1"', '"A/1"\r', '"old'],
    }
    return [
        (summary_id, dimension, key, 1)
        for summary_id in range(3, 15)
        for dimension, keys in keys_by_dimension.items()
        for key in rng.sample(keys, rng.choice([3] * 7 + [0]))
    ]


def _random_saved_report(rng: Random, report_id: int) -> tuple:
    def maybe_corrupt(value: object) -> object:
        return (
            value
            if rng.random() < 0.85
            else rng.choice([None, "7", 7, 7.5, True, [], {}, [1]])
        )

    def make_ip_entry() -> object:
        return maybe_corrupt(
            {
                "hits": maybe_corrupt(rng.randrange(9)),
                "key": maybe_corrupt(f"10.0.0.{rng.randrange(9)}"),
            }
        )

    timestamps = [
        "2024-01-02T03:04:05Z",
        "2024-01-02T03:04:05.25-03:30",
        "0001-01-01T00:00:00Z",
    ]
    timestamps += [
        "2024-02-30T00:00:00Z",
        "2024-01-02 03:04:05",
        "2024-01-02T03:04:05",
        "soon",
    ]
    fields = {
        "ips": [make_ip_entry() for _ in range(rng.randrange(5))],
        "totalRequests": rng.choice([0, 2**40]),
        "TotalRequests": 5,
        "uniqueIps": 3,
        "uniqueUserAgents": -1,
        "timeRange": {
            "start": maybe_corrupt(rng.choice(timestamps)),
            "end": rng.choice(timestamps),
        },
        "processingStats": {
            "fileSize": maybe_corrupt(10),
            "parseerrors": 1,
            "parseErrors": maybe_corrupt(0),
        },
    }
    sampled_fields = rng.sample(list(fields), rng.choice([6, 7, 7]))
    text = json.dumps(
        {name: maybe_corrupt(fields[name]) for name in sampled_fields},
        indent=rng.choice([None, 2]),
    )
    corrupted_variants = [
        None,
        "",
        "null",
        "3",
        text[:-1],
        f"{text} x",
        f"{text},{text}",
        f"[{text}]",
        f"{text}]",
    ]
    corrupted_variants += [text.replace('"', "'"), f" {text}\n"]
    text = text if rng.random() < 0.7 else rng.choice(corrupted_variants)
    return report_id, 1, at(0), rng.randint(1, 4), rng.random() < 0.8, "none", text


def _random_counter_change(rng: Random, change_id: int) -> tuple:
    key = rng.choice(
        [
            None,
            "",
            "a",
            "A",
            "a ",
            "é",
            "e\u0301",
            "\uffff",
            "\U0001f600",
            f"k{change_id}",
        ]
    )
    return (
        change_id,
        key,
        rng.choice([None, 0, 0, 2**32 - 1]),
        at(rng.randrange(-3, 3) * DAY),
    )
