"""Mix sources to target weights using Poisson resampling.

To sample a source at ``rate`` times its size, each document is repeated a Poisson-distributed number
of times with mean ``rate``. The count comes from inverse transform sampling on a hash of the document,
so it is deterministic across runs and retries and needs no coordination between tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from logloom.functions.draws import random_bits
from logloom.functions.sql import extend, literal, named_columns
from logloom.llm.columns import (
    with_materialized_columns,
    with_group_index,
    restored,
    with_working_columns,
)
from logloom.operators.joins import null_safe_join
from logloom.sources.scratch import materialize, materialize_and_measure

# Counts more than this many times (standard deviation + 1) from the mean have a probability
# below the resolution of a 53-bit uniform sample.
_TAIL_DEVIATIONS = 12


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    temperature: float = 2.0,
    size_expr: str = "octet_length(text)",
) -> DataFrame:
    """Compute each source's sampling rate, returning ``(source, documents, size, weight, rate)``.

    The target size is ``epochs`` times the input size, as measured by ``size_expr`` (null counts as 0;
    pass ``"1"`` to weight by document count). ``weights`` gives each source's relative share, and omitted
    sources get zero. Without ``weights``, each share is proportional to the source's size raised to
    ``1 / temperature``. A null source is treated like any other. Missing or zero-size sources cannot be
    sampled, so the remaining weights are normalized to sum to 1.
    """
    if (
        epochs < 0
        or temperature <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs must not be negative, and the temperature must be positive"
        )
    if weights is None:
        raw_weight_expr = f"pow(size, {1 / temperature}D)"
    else:
        terms = (
            f"IF(source <=> {literal(name)}, {weight}D, 0)"
            for name, weight in weights.items()
        )
        raw_weight_expr = f"greatest(0D, 0D{''.join(f', {term}' for term in terms)})"
    sizes_df = docs.groupBy("source").agg(
        *named_columns(documents="count(*)", size=f"coalesce(sum({size_expr}), 0)")
    )
    sizes_df, totals = materialize_and_measure(
        extend(sizes_df, wanted=f"IF(size > 0, {raw_weight_expr}, 0)"),
        size="sum(size)",
        wanted="sum(wanted)",
    )
    return extend(
        sizes_df,
        weight=f"wanted / {totals['wanted'] or 1}D",
        rate=f"coalesce(try_divide(weight * {epochs * float(totals['size'] or 0)}D, size), 0)",
    ).drop("wanted")


def poisson_resample(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row a Poisson-distributed number of times, using the ``rate`` of its ``source`` as the mean.

    Adds ``copy``, a zero-based index per input row, and ``position``, a consecutive zero-based index in a
    global random order. Random values are derived from a hash of ``doc_id`` and the full ``text``, so rows
    share them only if both columns are equal (null-safe). Sources without a rate produce no rows.
    """
    uniform_df = extend(
        with_working_columns(
            docs, source="source", identity="xxhash64(string(doc_id), text)"
        ),
        uniform=f"shiftrightunsigned({random_bits('identity', 'copies', seed)}, 11) / {2**53}D",
    )
    copy_counts_df = extend(
        null_safe_join(
            uniform_df, materialize(_build_poisson_cdf_tables(rates)), ["source"]
        ),
        copies="fewest + size(filter(cumulative, below -> below <= uniform))",
    )
    exploded_df = copy_counts_df.filter("copies > 0").selectExpr(
        "*", "explode(sequence(0, copies - 1)) AS copy"
    )
    hashed_df = extend(
        exploded_df, order_hash=random_bits("identity, copy", "order", seed)
    )
    indexed_df = with_group_index(
        hashed_df, "position", [], ["order_hash", "identity", "copy"]
    )
    return restored(indexed_df, "copy", "position")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    temperature: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return a shuffled mixture in which each source's expected share of the bytes equals its weight.

    See :func:`compute_sampling_rates` for the arguments and :func:`poisson_resample` for the output. Null
    and empty texts count as zero bytes and are resampled like any other document in their source.
    """
    return poisson_resample(
        docs, compute_sampling_rates(docs, weights, epochs, temperature), seed
    )


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Return ``(source, fewest, cumulative)``: each source's Poisson CDF at ``fewest``, ``fewest + 1``, and so on.

    Each term is the previous term times ``rate / count``. Starting near the mean and normalizing by the
    sum keeps the terms in floating-point range at any rate, whereas ``exp(-rate)`` would underflow.
    """
    tail_width = f"{_TAIL_DEVIATIONS} * (sqrt(rate) + 1)"
    bounds_df = rates.filter("rate > 0").selectExpr(
        "source",
        "rate",
        f"int(greatest(rate - {tail_width}, 0)) AS fewest",
        f"int(rate + {tail_width}) AS most",
    )
    running_sums = """aggregate(
        sequence(fewest + 1, most),
        struct(1D AS term, array(1D) AS sums),
        (so_far, count) -> struct(
            so_far.term * rate / count AS term,
            array_append(so_far.sums, element_at(so_far.sums, -1) + so_far.term * rate / count) AS sums
        )
    ).sums"""
    return with_materialized_columns(bounds_df, sums=running_sums).selectExpr(
        "source",
        "fewest",
        "transform(sums, part -> part / element_at(sums, -1)) AS cumulative",
    )
