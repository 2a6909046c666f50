"""Deterministic random sampling.

``rand()`` depends on partitioning, so a retried task or a different cluster could produce different
values. These functions hash a seed, a draw name and the row ID instead.
"""

from collections.abc import Sequence
from itertools import accumulate

from logloom.functions.sql import literal, literals


def random_bits(row_id: str, name: str, seed: int) -> str:
    """Generate 64 pseudorandom bits for a row. Draws with different names or seeds are independent."""
    return f"xxhash64(bigint({seed}), {literal(name)}, {row_id})"


def uniform_int(bits: str, low: int, high: int) -> str:
    """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
    if high < low:
        raise ValueError(f"there is no integer from {low} to {high}")
    return f"({low} + pmod({bits}, {high - low + 1}))"


def uniform_choice(bits: str, items: Sequence[str | int]) -> str:
    """Sample one item, with equal probability for each position."""
    return f"array({literals(items)})[int({uniform_int(bits, 0, len(items) - 1)})]"


def weighted_choice(
    bits: str, items: Sequence[str | int], weights: Sequence[int]
) -> str:
    """Sample one item by weight, or uniformly if ``weights`` and ``items`` differ in length."""
    if len(weights) != len(items):
        return uniform_choice(bits, items)
    if sum(weights) <= 0 or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    sample = uniform_int(bits, 0, sum(weights) - 1)
    branches = (
        f"WHEN {sample} < {upper_bound} THEN {literal(item)}"
        for item, upper_bound in zip(items, accumulate(weights), strict=True)
    )
    return f"CASE {' '.join(branches)} END"


def descending_weights(count: int) -> range:
    """Return weights from ``count`` down to 1."""
    return range(count, 0, -1)
