"""Maintain a table of daily traffic per server, handling late-arriving and duplicate lines."""

from pyspark.sql import DataFrame

from logloom.functions.numbers import SERVER_ERROR
from logloom.functions.sql import named_columns
from logloom.functions.times import local_date
from logloom.operators.parsing import valid_requests
from logloom.operators.upserts import KeyedTable, upsert_idempotent
from logloom.sources.table_store import TableStore

DAILY_TRAFFIC = KeyedTable(
    name="daily_traffic",
    schema="""host_id BIGINT, log_day DATE, utc_offset_min INT, hits BIGINT, resp_bytes BIGINT,
        server_errors BIGINT, last_shipped_at TIMESTAMP""",
    partition="unix_date(log_day) div 32",
    measures={
        "hits": "sum",
        "resp_bytes": "sum",
        "server_errors": "sum",
        "last_shipped_at": "max",
    },
)


def upsert_daily_traffic(lines: DataFrame, store: TableStore) -> None:
    """Upsert a batch of ``access_lines`` into :data:`DAILY_TRAFFIC`.

    Lines are attributed to their local event date, however late they arrive, and are deduplicated
    across batches. Batches may therefore overlap, and replaying one is a no-op.
    """
    events_df = valid_requests(lines).select(
        "host_id",
        "utc_offset_min",
        "resp_bytes",
        *named_columns(
            event_id="line_id",
            sent_at="shipped_at",
            log_day=local_date("ts", "utc_offset_min"),
            hits="1L",
            server_errors=f"bigint({SERVER_ERROR})",
            last_shipped_at="shipped_at",
        ),
    )
    with store.transaction() as txn:
        upsert_idempotent(txn, DAILY_TRAFFIC, events_df)
