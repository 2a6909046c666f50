"""Tests for graph algorithms on long chains, hubs and cycles, checked against pure Python implementations."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from logloom.operators import graphs
from tests.builders import make_df, collect_sorted

EDGES_SCHEMA = "src BIGINT, dst BIGINT"


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record each ``materialize_and_measure`` call so tests can count an algorithm's passes."""
    calls = []
    original = graphs.materialize_and_measure

    def spy(df, **aggregates):
        calls.append(aggregates)
        return original(df, **aggregates)

    monkeypatch.setattr(graphs, "materialize_and_measure", spy)
    return calls


def bfs_depths(edges: list[tuple[int, int]], sources: set[int]) -> dict[int, int]:
    depths, frontier, depth = {}, sources, 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            dst for src, dst in edges if src in frontier
        } - depths.keys(), depth + 1
    return depths


@pytest.mark.parametrize("iterations", [0, 7, 20])
def test_page_rank_matches_power_iteration(spark, iterations):
    rng = Random(1)
    nodes = range(30)
    edges = [
        (src, dst)
        for src in range(20)
        for dst in rng.sample(range(25), 3)
        if src != dst
    ]
    weights = {edge: rng.randint(1, 9) for edge in edges}
    out_weights = Counter()
    for (src, _), weight in weights.items():
        out_weights[src] += weight
    scores = [1 / len(nodes)] * len(nodes)
    for _ in range(iterations):
        contributions = [
            sum(scores[node] for node in nodes if node not in out_weights) / len(nodes)
        ] * len(nodes)
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = [
            0.15 / len(nodes) + 0.85 * contribution for contribution in contributions
        ]

    edges_df = make_df(
        spark,
        f"{EDGES_SCHEMA}, weight BIGINT",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    result_df = graphs.page_rank(
        edges_df, spark.range(len(nodes)).toDF("node"), iterations
    )
    assert [score for _, score in collect_sorted(result_df)] == pytest.approx(
        scores, rel=1e-12
    )


def test_shortest_paths_match_bfs_on_long_chains_in_few_passes(spark, passes):
    rng = Random(2)
    chain = rng.sample(range(1, 801), 800)
    directed = list(pairwise([0, *chain[:400]]))
    bidirectional = list(pairwise([0, *chain[400:]]))
    shortcuts = [(chain[i], chain[i + 7]) for i in (50, 54, 200, 600)]
    edges = [*directed, *bidirectional, *((b, a) for a, b in bidirectional), *shortcuts]
    edges += [(5, 5), (900, 901), (901, 900), (900, 3)]
    result_df = graphs.shortest_path_lengths(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "node BIGINT", [(0,), (999,)]),
    )
    assert dict(collect_sorted(result_df)) == bfs_depths(edges, {0, 999})
    assert len(passes) <= 14


def test_connected_components_on_ordered_chain_hub_and_random_edges(spark, passes):
    rng = Random(3)
    edges = [
        *pairwise(range(400)),
        *((1_000, leaf) for leaf in range(1_001, 1_300)),
        (7_000, 7_000),
    ]
    edges += [tuple(rng.sample(range(2_000, 2_300), 2)) for _ in range(150)]
    components = {}
    for node, component_id in collect_sorted(
        graphs.connected_components(make_df(spark, EDGES_SCHEMA, edges))
    ):
        components.setdefault(component_id, []).append(node)
    undirected = edges + [(dst, src) for src, dst in edges]
    assert all(
        members == sorted(bfs_depths(undirected, {component_id}))
        for component_id, members in components.items()
    )
    assert sum(map(len, components.values())) == len(
        {src for src, dst in undirected if src != dst}
    )
    assert len(passes) <= 8


def test_find_roots_on_deep_and_wide_trees(spark, passes):
    parents = {0: None, 5_000: None, 9_000: None}
    parents |= {node: node - 1 for node in range(1, 1_000)} | dict.fromkeys(
        range(5_001, 5_400), 5_000
    )
    expected = [(node, 0, node) for node in range(1_000)]
    expected += [(node, 5_000, int(node > 5_000)) for node in range(5_000, 5_400)] + [
        (9_000, 9_000, 0)
    ]
    assert (
        collect_sorted(
            graphs.find_roots(
                make_df(spark, "node BIGINT, parent BIGINT", parents.items())
            )
        )
        == expected
    )
    assert len(passes) <= 5


def test_find_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        graphs.find_roots(
            make_df(spark, "node BIGINT, parent BIGINT", [(1, 2), (2, 1)])
        )
