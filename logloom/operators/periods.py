"""Time series over integer periods, such as hours or days since the Unix epoch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.functions.sql import literal, named_columns
from logloom.operators.joins import union_all
from logloom.sources.scratch import materialize_and_measure

_PERIODS_PER_BLOCK = 10_000


def fill_gaps(counts: DataFrame, by: Sequence[str], period: str) -> DataFrame:
    """Fill in missing periods for every group, from the table's earliest period to its latest.

    All other columns are treated as counts and set to 0 in the added rows.
    """
    counts, bounds = materialize_and_measure(
        counts, first=f"min({period})", last=f"max({period})"
    )
    return fill_gaps_between(counts, by, period, bounds["first"], bounds["last"])


def fill_gaps_between(
    counts: DataFrame,
    by: Sequence[str],
    period: str,
    first: int | None,
    last: int | None,
) -> DataFrame:
    """Like :func:`fill_gaps`, but for an explicit range. Rows outside the range are kept."""
    # A few groups can explode into long series, so generate the periods in blocks across many tasks.
    start, stop = (f"bigint({literal(bound)})" for bound in (first, last))
    blocks = (
        counts.select(*by)
        .distinct()
        .selectExpr(
            *by, f"explode(sequence({start}, {stop}, {_PERIODS_PER_BLOCK})) AS block"
        )
    )
    partitioned_blocks = blocks.repartition(
        counts.sparkSession.sparkContext.defaultParallelism, *by, "block"
    )
    periods_expr = f"explode(sequence(block, least(block + {_PERIODS_PER_BLOCK - 1}, {stop}))) AS {period}"
    sum_exprs = {
        c: f"coalesce(sum({c}), 0)" for c in counts.columns if c not in (*by, period)
    }
    filled = union_all([counts, partitioned_blocks.selectExpr(*by, periods_expr)])
    return filled.groupBy(*by, period).agg(*named_columns(**sum_exprs))
