"""Query plans for reproducible random data: a synthetic log and per-row random values."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logloom.functions import draws
from logloom.functions.sql import named_columns
from logloom.functions.times import DAY
from logloom.jobs import synthesize
from logloom.plans.inputs import read_archived_requests
from logloom.sources.scratch import create_scratch_dir
from logloom.sources.tables import load_table

SEED = 42
SAMPLE_END = datetime(2024, 3, 18, tzinfo=UTC)


def log_synthesize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic log files with the same total line count as the real log."""
    line_count = load_table(spark, data_dir, "access_lines").count()
    lines_df = synthesize.write_sample_log(
        spark, create_scratch_dir(spark), line_count, SEED, SAMPLE_END
    )
    return lines_df.withColumnRenamed("raw_line", "log_line")


def weighted_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample categories for each archived request using explicit, descending and length-mismatched weights."""
    slots = range(1, len(synthesize.PATHS) + 1)
    return read_archived_requests(spark, data_dir).select(
        "request_id",
        *named_columns(
            drawn_method=draws.weighted_choice(
                _bits("method"), synthesize.METHODS, synthesize.METHOD_WEIGHTS
            ),
            drawn_slot=draws.weighted_choice(
                _bits("slot"), slots, draws.descending_weights(len(slots))
            ),
            drawn_fallback=draws.weighted_choice(
                _bits("fallback"), ("a", "b", "c"), (9, 1)
            ),
        ),
    )


def uniform_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample a response size, a status and a timestamp up to a day earlier for each archived request."""
    age_seconds = draws.uniform_int(_bits("age"), 0, DAY - 1)
    return read_archived_requests(spark, data_dir).select(
        "request_id",
        *named_columns(
            drawn_bytes=f"int({draws.uniform_int(_bits('bytes'), *synthesize.RESPONSE_BYTES)})",
            drawn_status=draws.uniform_choice(_bits("status"), synthesize.STATUSES),
            drawn_ts=f"timestamp_seconds(unix_seconds(ts) - {age_seconds})",
        ),
    )


def _bits(salt: str) -> str:
    return draws.random_bits("request_id", salt, SEED)
