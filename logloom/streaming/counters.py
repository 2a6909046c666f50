"""Usage counters updated from a stream of ``counter_changes``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.sql import named_columns
from logloom.operators.frequencies import to_increments
from logloom.operators.upserts import KeyedTable, upsert_idempotent
from logloom.sources.table_store import TableStore
from logloom.streaming.deliveries import start_transactional_sink

COUNTERS = KeyedTable(
    name="counters",
    schema="counter_key STRING, total BIGINT, changes BIGINT, last_changed_at TIMESTAMP",
    measures={"total": "sum", "changes": "sum", "last_changed_at": "max"},
)


def stream_counters(
    changes_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Apply each change to :data:`COUNTERS` exactly once. New keys start from zero."""
    events_df = to_increments(changes_df).select(
        "counter_key",
        *named_columns(
            event_id="change_id",
            sent_at="changed_at",
            total="amount",
            changes="1L",
            last_changed_at="changed_at",
        ),
    )
    return start_transactional_sink(
        events_df,
        store,
        lambda snapshot, batch_df: upsert_idempotent(snapshot, COUNTERS, batch_df),
        interval,
    )
