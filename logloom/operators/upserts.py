"""Batch upserts into stored tables. Write volume is proportional to the batch size."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.functions.sql import extend, named_columns
from logloom.functions.times import DAY, period
from logloom.operators.joins import null_safe_join
from logloom.sources.scratch import cached
from logloom.sources.table_store import Layer, Snapshot, Table, partition_numbers


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per key, stored as layers of changes.

    ``measures`` maps each measure column to the aggregate function that merges its values. All other
    columns form the key, and the partition must depend only on the key. Merged rows that fail the
    ``is_live`` predicate are dropped, so a row can be retracted by appending its negated measures.
    """

    measures: Mapping[str, str]
    is_live: str = "true"

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def keys(self) -> list[str]:
        return [column for column in self.columns if column not in self.measures]

    @property
    def aggregates(self) -> dict[str, str]:
        return {
            column: f"{agg_func}({column})"
            for column, agg_func in self.measures.items()
        }

    def merged(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        if num_partitions:
            df = df.repartition(num_partitions, *self.keys)
        if not self.measures:
            return df.select(*self.columns).distinct()
        return (
            df.groupBy(*self.keys)
            .agg(*named_columns(**self.aggregates))
            .filter(self.is_live)
            .select(*self.columns)
        )


def upsert(snapshot: Snapshot, table: KeyedTable, df: DataFrame) -> Layer:
    """Merge rows into the stored rows with the same key, and insert rows with new keys."""
    return snapshot.append(table, table.merged(df))


def lookup_by_keys(
    snapshot: Snapshot,
    table: KeyedTable,
    keys: DataFrame,
    partitions: Collection[int] | None = None,
) -> DataFrame:
    """Return the stored rows that match a row in ``keys``.

    ``keys`` holds a subset of the key columns, which must include the sort key columns. Only matching
    rows are merged, and if the table has a sort key, most other rows are skipped on read.
    """
    return table.merged(
        null_safe_join(
            snapshot.read_near(table, keys, partitions), keys, keys.columns, "left_semi"
        )
    )


def upsert_idempotent(
    snapshot: Snapshot, table: KeyedTable, events: DataFrame
) -> Layer:
    """:func:`upsert` events exactly once, regardless of duplicate or late delivery.

    In addition to the table's columns, events have an ``event_id`` and a ``sent_at`` time of first
    send. Duplicates are identical in every column, so only the IDs for the days in the batch are
    checked. Duplicates add no rows.
    """
    dedup_table = _get_dedup_table(table)
    with cached(
        extend(events, sent_day=period("sent_at", DAY)).drop("sent_at")
    ) as batch:
        seen_ids = snapshot.read_layers(
            dedup_table, *partition_numbers(batch, dedup_table.partition)
        )
        with_bitmask = extend(
            batch,
            id_block="shiftright(event_id, 6)",
            id_bits="shiftleft(1L, int(event_id & 63))",
        )
        is_seen = F.expr("id_block = seen_block AND (id_bits & seen_bits) != 0")
        new_events = with_bitmask.join(
            seen_ids.toDF("seen_day", "seen_block", "seen_bits"), is_seen, "left_anti"
        )
        # Compute the changes to both the target table and the deduplication table in a single aggregation.
        grouped = new_events.distinct().groupingSets(
            [table.keys, dedup_table.keys], *table.keys, *dedup_table.keys
        )
        with cached(
            grouped.agg(*named_columns(**table.aggregates, **dedup_table.aggregates))
        ) as changes:
            snapshot.append(
                dedup_table,
                changes.filter("id_block IS NOT NULL").select(*dedup_table.columns),
            )
            return snapshot.append(
                table, changes.filter("id_block IS NULL").select(*table.columns)
            )


def _get_dedup_table(table: KeyedTable) -> KeyedTable:
    """Return the bitmap table of event IDs applied to ``table``, partitioned by the day they were first sent.

    It replaces streaming state, which could never expire because a duplicate may arrive at any time.
    """
    return KeyedTable(
        name=f"{table.name}_ids",
        schema="sent_day BIGINT, id_block BIGINT, id_bits BIGINT",
        partition="sent_day",
        measures={"id_bits": "bit_or"},
    )
