"""Simulate a TTL cache in front of each site to estimate its savings.

Whether a request is a hit depends on the preceding miss, so each URI's requests must be processed in order.
They are pre-aggregated per second, then processed in multi-day blocks, each starting from the previous
block's expiry times. The block length therefore bounds task memory, even for the hottest URI.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.functions.sql import extend, literals, named_columns
from logloom.functions.times import DAY
from logloom.operators.joins import null_safe_join, union_all
from logloom.sources.scratch import Workspace, materialize

_IS_CACHEABLE = "method = 'GET' AND status = 200 AND remote_user IS NULL"


def cache_savings(
    requests: DataFrame,
    ttls: Sequence[int] = (60, 600, 3_600, DAY),
    block_seconds: int = 10 * DAY,
) -> DataFrame:
    """Return the requests and bytes a cache would have served, per ``site`` and TTL in seconds.

    Anonymous GET requests with status 200 are cacheable, keyed by full URI. A request is a hit if it arrives
    less than one TTL after the latest miss, with timestamp ties broken by ``request_id``. Hits do not
    refresh the TTL, and cache capacity is unlimited.
    """
    if not ttls or min(ttls) < 1:
        raise ValueError(
            "at least one lifetime is needed, and each must be a second or more"
        )
    ttls = sorted(set(ttls))
    keyed_df = extend(
        requests,
        entry=f"IF({_IS_CACHEABLE}, uri, NULL)",
        second="IF(entry IS NULL, 0, unix_seconds(ts))",
    )
    per_second = keyed_df.groupBy("site", "entry", "second").agg(
        *named_columns(
            requests="count(*)",
            bytes="coalesce(sum(resp_bytes), 0)",
            first_bytes="min_by(coalesce(resp_bytes, 0), request_id)",
        )
    )
    blocks = per_second.groupBy(
        "site",
        "entry",
        *named_columns(block=f"floor(second / {max(block_seconds, *ttls)})"),
    ).agg(
        *named_columns(
            requests="sum(requests)",
            bytes="sum(bytes)",
            seconds="sort_array(collect_list(struct(second, first_bytes)))",
        )
    )
    with Workspace() as workspace:
        blocks, stats = workspace.measured_table(
            blocks.sortWithinPartitions("block"), numbers="collect_set(block)"
        )
        empty_state = f"transform(array({literals(ttls)}), ttl -> struct(ttl, bigint(NULL) AS expires))"
        round_results = [_simulate_cache(blocks.filter("false"), empty_state)]
        for block_ids in _schedule_block_rounds(stats["numbers"]):
            previous_state_df = round_results[-1].selectExpr(
                "site", "entry", "block + 1 AS block", "caches AS earlier"
            )
            round_df = blocks.filter(f"block IN ({literals(block_ids)})")
            round_df = null_safe_join(
                round_df, previous_state_df, ["site", "entry", "block"], "left"
            )
            carried_state = (
                "transform(earlier, cache -> struct(cache.ttl, cache.expires))"
            )
            round_results.append(
                workspace.table(
                    _simulate_cache(
                        round_df, f"coalesce({carried_state}, {empty_state})"
                    )
                )
            )
        cacheable_filter = "FILTER (WHERE entry IS NOT NULL)"
        return materialize(
            union_all(round_results)
            .selectExpr("site", "entry", "requests AS seen", "bytes", "inline(caches)")
            .groupBy("site", *named_columns(ttl_seconds="ttl"))
            .agg(
                *named_columns(
                    requests="sum(seen)",
                    cacheable=f"coalesce(sum(seen) {cacheable_filter}, 0)",
                    cache_hits=f"coalesce(sum(seen - misses) {cacheable_filter}, 0)",
                    saved_bytes=f"coalesce(sum(bytes - missed_bytes) {cacheable_filter}, 0)",
                    hit_rate="cache_hits / requests",
                )
            )
        )


def _schedule_block_rounds(block_ids: Sequence[int]) -> list[list[int]]:
    """Group blocks into as few rounds as possible, with each block one round after its immediate predecessor."""
    round_by_block: dict[int, int] = {}
    rounds = defaultdict(list)
    for block_id in sorted(block_ids):
        round_by_block[block_id] = round_by_block.get(block_id - 1, -1) + 1
        rounds[round_by_block[block_id]].append(block_id)
    return list(rounds.values())


def _simulate_cache(blocks: DataFrame, initial_state: str) -> DataFrame:
    """Fold each block's ``seconds`` into ``caches``, which holds the misses and final expiry time per TTL."""
    caches_expr = f"""transform({initial_state}, cache -> aggregate(
        seconds,
        struct(cache.ttl, cache.expires, 0L AS misses, 0L AS missed_bytes),
        (state, next) -> IF(next.second < state.expires, state, struct(
            state.ttl,
            next.second + state.ttl AS expires,
            state.misses + 1 AS misses,
            state.missed_bytes + next.first_bytes AS missed_bytes))))"""
    return blocks.select(
        "site",
        "entry",
        "block",
        "requests",
        "bytes",
        *named_columns(caches=caches_expr),
    )
