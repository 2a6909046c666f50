"""Generate synthetic access logs of any size for load tests and demos.

Each field is drawn independently from the seed and the row number, so the same parameters produce the
same lines on any cluster. No shuffle is required.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logloom.functions import draws
from logloom.functions.log_format import log_line
from logloom.functions.sql import named_columns
from logloom.functions.times import DAY
from logloom.sources.filesystem import Location
from logloom.sources.log_files import write_log_lines

DEFAULT_LINES = 10_000
_LINES_PER_TASK = 1_000_000

# Traffic distribution: weighted clients and methods, statuses sampled uniformly (repeated entries
# add weight), and the minimum and maximum response size.
CLIENTS = [f"10.24.{network}.{host}" for network in (1, 2) for host in (11, 12, 13, 14)]
CLIENT_WEIGHTS = (40, 35, 25, 20, 20, 10, 8, 5)
METHODS = ("GET", "POST", "PUT", "DELETE")
METHOD_WEIGHTS = (80, 15, 3, 2)
STATUSES = (200, 200, 200, 200, 200, 304, 404, 500)
RESPONSE_BYTES = (200, 5199)

# Paths of a fictional library website, most popular first, and how many times each appears in PATHS.
# The resulting 26 entries are sampled with descending weights.
_PATH_WEIGHTS = {
    "/": 3,
    "/catalog": 3,
    "/catalog/new": 2,
    "/static/library.css": 2,
    "/opening-hours": 2,
    "/svc/loans": 2,
    "/catalog/title/1042": 1,
    "/catalog/title/2077": 1,
    "/catalog/title/3519": 1,
    "/events": 1,
    "/events/story-time": 1,
    "/branches": 1,
    "/members/sign-in": 1,
    "/members/holds": 1,
    "/svc/renewals": 1,
    "/files/reading-list.pdf": 1,
    "/help": 1,
    "/staff": 1,
}
PATHS = [path for path, repeats in _PATH_WEIGHTS.items() for _ in range(repeats)]
REFERRERS = (
    "-",
    "https://library.example/",
    "https://finder.example/results",
    "https://town.example/services",
    "https://readers.example/thread/58",
)
AGENTS = (
    "SampleBrowser/4.2 (Desktop; x64)",
    "SampleBrowser/4.2 (Phone; arm64)",
    "SampleBrowser/4.2 (Tablet; arm64)",
    "SampleBot/1.3 (+https://finder.example/bot)",
    "sample-fetch/0.9",
)


def generate_sample_requests(
    spark: SparkSession,
    count: int = DEFAULT_LINES,
    seed: int = 42,
    end: datetime | None = None,
) -> DataFrame:
    """Generate ``count`` typed requests, numbered by ``row_no``, over the 24 hours up to ``end`` (default: now)."""
    if count < 0:
        raise ValueError(f"the number of lines must not be negative, not {count}")
    end = end or datetime.now(UTC)
    if end.tzinfo is None:
        raise ValueError("the end time needs a time zone")

    def random_bits_expr(field: str) -> str:
        return draws.random_bits("id", field, seed)

    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // _LINES_PER_TASK
    )
    age_seconds = draws.uniform_int(random_bits_expr("time"), 0, DAY - 1)
    return spark.range(0, count, numPartitions=num_partitions).select(
        *named_columns(
            row_no="id",
            ip=draws.weighted_choice(random_bits_expr("ip"), CLIENTS, CLIENT_WEIGHTS),
            remote_user="string(NULL)",
            ts=f"timestamp_seconds({int(end.timestamp())} - {age_seconds})",
            utc_offset_min="0",
            method=draws.weighted_choice(
                random_bits_expr("method"), METHODS, METHOD_WEIGHTS
            ),
            uri=draws.weighted_choice(
                random_bits_expr("uri"), PATHS, draws.descending_weights(len(PATHS))
            ),
            protocol="'HTTP/1.1'",
            status=draws.uniform_choice(random_bits_expr("status"), STATUSES),
            resp_bytes=draws.uniform_int(random_bits_expr("bytes"), *RESPONSE_BYTES),
            referrer=draws.uniform_choice(random_bits_expr("referrer"), REFERRERS),
            user_agent=draws.uniform_choice(random_bits_expr("agent"), AGENTS),
        )
    )


def write_sample_log(
    spark: SparkSession,
    output: Location,
    count: int = DEFAULT_LINES,
    seed: int = 42,
    end: datetime | None = None,
) -> DataFrame:
    """Overwrite ``output`` with log files built from :func:`generate_sample_requests`, and return the lines."""
    lines = generate_sample_requests(spark, count, seed, end).select(
        "row_no", *named_columns(raw_line=log_line())
    )
    write_log_lines(lines, output)
    return lines
