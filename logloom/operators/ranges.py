"""Range partitioning for freshly written data, without a full scan to choose the boundaries.

``repartitionByRange`` scans all rows an extra time to sample their keys. A job that writes the rows itself can
collect the sample during the write, or cluster the rows so that the sample is in a few files. The sample only
affects partition balance. Keys are integer arrays, which Spark compares element by element, nulls first.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.sql import literals, named_columns, quote_identifiers

Keys = Sequence[Sequence[int | None]]

_KEYS_PER_RANGE = 1_000
_MAX_SAMPLED_KEYS = 1_000_000


def compute_sample_fraction(num_rows: int, num_partitions: int) -> float:
    """Return the sampling fraction needed to split ``num_rows`` rows into ``num_partitions`` balanced ranges."""
    return min(_KEYS_PER_RANGE * num_partitions, _MAX_SAMPLED_KEYS, num_rows) / max(
        num_rows, 1
    )


def shuffle_position_expr(num_partitions: int, *columns: str) -> str:
    """Return an expression that hashes ``columns`` into [0, 1), increasing with the row's hash partition ID.

    Rows below any threshold form an unbiased sample. In files written after a shuffle on those columns,
    Parquet predicate pushdown skips most other rows.
    """
    return f"(pmod(hash({quote_identifiers(*columns)}), {num_partitions}) + pmod(xxhash64({quote_identifiers(*columns)}), 1024) / 1024) / {num_partitions}"


def repartition_by_sample(
    df: DataFrame, num_partitions: int, key: str, sample: Keys
) -> DataFrame:
    """Range-partition ``df`` by ascending ``key``, using quantiles of the key ``sample`` as boundaries."""
    sorted_keys = sorted(
        sample,
        key=lambda values: [-inf if value is None else value for value in values],
    )
    boundaries = [
        f"array({literals(sorted_keys[len(sorted_keys) * i // num_partitions])})"
        for i in range(1, num_partitions)
        if sorted_keys
    ]
    boundaries_expr = f"CAST(array({', '.join(boundaries)}) AS ARRAY<ARRAY<BIGINT>>)"
    assigned = df.select(
        "*", *named_columns(_key=key, _starts=boundaries_expr, _range="0")
    )
    # Use binary search so that the generated code stays small for any number of ranges.
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_range = f"_range + {2**bit}"
        assigned = assigned.withColumn(
            "_range",
            F.expr(
                f"IF(get(_starts, {candidate_range} - 1) <= _key, {candidate_range}, _range)"
            ),
        )
    return (
        assigned.drop("_key", "_starts")
        .repartitionById(num_partitions, "_range")
        .drop("_range")
    )
