"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards, so no hash ring or lookup table is needed.
Going from ``n`` to ``n + 1`` shards moves about ``1 / (n + 1)`` of the rows, all into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from logloom.functions.draws import random_bits
from logloom.functions.sql import quote_identifiers
from logloom.llm.columns import with_group_index, restored, with_working_columns
from logloom.sources.filesystem import Location
from logloom.sources.outputs import overwrite_output
from logloom.tasks import ship_package

# Multiplier of the linear congruential generator specified by the algorithm.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorized over all keys, with about ``ln(num_shards)`` jumps each."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = next_shard[in_range]
    return shard_ids


def with_shard(
    df: DataFrame, num_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add a zero-based shard column without a shuffle.

    Equal keys map to the same shard, even across integer types of different widths. All null keys share a shard.
    """
    ship_package(df.sparkSession)
    key_col = F.col(quote_identifiers(key))
    if isinstance(df.select(key_col).schema[0].dataType, IntegralType):
        key_col = key_col.cast("long")
    return df.withColumn(name, _hash_to_shard(F.xxhash64(key_col), num_shards))


def with_slots(sharded_df: DataFrame) -> DataFrame:
    """Add the ``slot`` column described in :func:`assign_shards` to rows that already have a ``shard``."""
    keyed_df = with_working_columns(
        sharded_df,
        shard="shard",
        doc_id="doc_id",
        order_hash=random_bits("string(doc_id)", "slot", 0),
    )
    return restored(
        with_group_index(keyed_df, "slot", ["shard"], ["order_hash", "doc_id"]), "slot"
    )


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Slots are ordered by a hash of ``doc_id``, so the order is pseudorandom but deterministic, and a skewed
    key, such as a source, is indexed by many tasks. Rows with the same id, including null, get adjacent
    slots in arbitrary order. No other column affects the result.
    """
    return with_slots(with_shard(df, num_shards, key))


def write_shards(
    df: DataFrame, num_shards: int, output: Location, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned into ``shard=<number>`` directories, overwriting any existing output."""
    overwrite_output(
        with_shard(df, num_shards, key), output, "parquet", partition_by="shard"
    )


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    sharded_df = with_shard(
        with_shard(df, num_shards, key), new_num_shards, key, "new_shard"
    )
    return sharded_df.filter("shard != new_shard")


def _hash_to_shard(key_hash: Column, num_shards: int) -> Column:
    if not 1 <= num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(key_hash)
