"""Graph algorithms implemented as joins and aggregations over an edge table ``(src, dst)``.

Each hop joins the per-``node`` state with the edges and aggregates by destination. Every node has a
self-loop, so a hop reads the previous state only once and a pass of several hops has a linear query
plan. The state is materialized to shared storage after each pass. Adjacency lists are never
collected: for high-degree nodes, Spark splits the skewed join and tasks pre-aggregate incoming rows.
"""

from itertools import count

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from logloom.functions.sql import extend, named_columns
from logloom.operators.joins import null_safe_join, union_all, with_share
from logloom.operators.ranking import top_per_group
from logloom.sources.scratch import Workspace, materialize, materialize_and_measure

_HOPS_PER_PASS = 5
# Most sites are fully traversed within this many passes; beyond that, shortcut edges are worth the cost.
_PASSES_WITHOUT_SHORTCUTS = 4
_SHORTCUTS_PER_NODE = 3
_CLIMBS_PER_PASS = 3
# Each pass quadruples the distance covered, so this many passes reach the root of a tree of depth 2**30.
_MAX_CLIMBING_PASSES = 15


def page_rank(
    edges: DataFrame, nodes: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after exactly ``iterations`` PageRank steps from a uniform distribution.

    ``edges`` must have a ``weight`` column and no self-loops. ``nodes`` must be unique. Dangling
    nodes (those without outgoing edges) redistribute their score across all nodes.

    Redistributing directly would need a global sum after every step. Instead, term ``k`` holds the
    mass at each node after following ``k`` links from a uniform start. The score is a weighted sum
    of these terms, with weights derived from the term totals.
    """
    with Workspace() as workspace:
        # Node names can be long, so join on numeric IDs. Materializing the IDs keeps them stable.
        indexed_nodes = nodes.select(
            "node", F.monotonically_increasing_id().alias("number")
        )
        node_ids, node_stats = workspace.measured_table(indexed_nodes, nodes="count(*)")
        if node_stats["nodes"] == 0:
            return nodes.selectExpr("node", "1D AS score")
        for endpoint in ("src", "dst"):
            edges = (
                edges.join(node_ids.toDF(endpoint, "number"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("number", endpoint)
            )
        normalized_edges = with_share(edges, "weight", ["src"])
        self_loops = node_ids.selectExpr(
            "number AS src", "number AS dst", "0D AS share"
        )
        transitions = workspace.table(
            self_loops.union(normalized_edges.select("src", "dst", "share"))
        )

        state = node_ids.selectExpr("number AS node", "1D AS term_0")
        pass_results, term_totals = [(state, range(1))], [float(node_stats["nodes"])]
        for first_step in range(1, iterations + 1, _HOPS_PER_PASS):
            steps = range(first_step, min(first_step + _HOPS_PER_PASS, iterations + 1))
            for step in steps:
                term_exprs = {
                    f"term_{k}": f"sum(IF(src = dst, term_{k}, 0))"
                    for k in range(first_step, step)
                }
                term_exprs[f"term_{step}"] = (
                    f"{damping}D * sum(share * term_{step - 1})"
                )
                state = _propagate_along_edges(state, transitions).agg(
                    *named_columns(**term_exprs)
                )
            state, pass_totals = workspace.measured_table(
                state, **{t: f"sum({t})" for t in term_exprs}
            )
            pass_results.append((state, steps))
            term_totals += [pass_totals[f"term_{k}"] for k in steps]

        weights = _compute_term_weights(term_totals)
        partial_scores = (
            pass_df.selectExpr(
                "node",
                " + ".join(f"{weights[k]!r}D * term_{k}" for k in pass_steps)
                + " AS part",
            )
            for pass_df, pass_steps in pass_results
        )
        scores = (
            union_all(partial_scores)
            .groupBy(*named_columns(number="node"))
            .agg(*named_columns(score="sum(part)"))
        )
        return materialize(node_ids.join(scores, "number").drop("number"))


def shortest_path_lengths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, depth)`` for every node reachable from a ``node`` in ``sources``, with no depth limit.

    Nodes whose depth just decreased relax their outgoing edges until all depths converge. If
    convergence is slow, as on chains of "next page" links, progressively longer shortcut edges are
    added. Shortcuts represent real paths and no edges are removed, so they speed up the search
    without changing the result.
    """
    candidate_nodes = edges.selectExpr("dst AS node").union(sources).distinct()
    transitions = materialize(
        edges.filter("src != dst")
        .selectExpr("src", "dst", "1L AS length")
        .union(candidate_nodes.selectExpr("node", "node", "0L"))
    )
    state = extend(sources, depth="0L", fell="true")
    shortcuts = None
    for pass_number in count(1):
        for _ in range(_HOPS_PER_PASS):
            state = _propagate_along_edges(
                state, transitions, "fell OR length = 0"
            ).agg(
                *named_columns(
                    depth="min(depth + length)",
                    fell="min(depth + length) IS DISTINCT FROM min(IF(length = 0, depth, NULL))",
                )
            )
        state, progress = materialize_and_measure(
            state, open="count_if(fell)", reach="max(depth)"
        )
        if progress["open"] == 0:
            return state.selectExpr("node", "int(depth) AS depth")
        if pass_number == _PASSES_WITHOUT_SHORTCUTS:
            unvisited_edges = transitions.filter("length = 1").join(
                state, F.expr("dst = node"), "left_anti"
            )
            shortcuts = _limit_paths_per_target(unvisited_edges)
            shortcut_length = 1
        if shortcuts is not None and shortcut_length < progress["reach"]:
            shortcuts = materialize(_two_hop_paths(_two_hop_paths(shortcuts)))
            shortcut_length = 4 * shortcut_length
            transitions = transitions.union(shortcuts)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another node.

    Each component is labeled with one of its members. In each pass, every node adopts the label with
    the smallest hash within a few hops, and nodes with the same label are contracted into one. The
    hash is salted per pass, so the expected number of passes is logarithmic in the size of the graph
    regardless of its topology.
    """
    label_mappings = []
    for salt in count():
        symmetric_edges_expr = (
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
        )
        transitions = (
            edges.filter("src != dst").selectExpr(symmetric_edges_expr).distinct()
        )
        transitions, edge_stats = materialize_and_measure(transitions, edges="count(*)")
        labels = transitions.filter("src = dst").selectExpr(
            "src AS node", "src AS component"
        )
        if edge_stats["edges"] == 0:
            break
        min_hash_label = named_columns(
            component=f"min_by(component, xxhash64({salt}, component))"
        )
        for _ in range(_HOPS_PER_PASS):
            labels = _propagate_along_edges(labels, transitions).agg(*min_hash_label)
        label_mappings.append(materialize(labels))
        edges = transitions.filter("src < dst")
        for endpoint in ("src", "dst"):
            edges = _relabel_nodes(edges, endpoint, label_mappings[-1])

    for mapping in reversed(label_mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``(node, root, hops)`` for a forest of ``(node, parent)`` rows, where roots have a null parent.

    Uses pointer jumping: each node repeatedly replaces its furthest known ancestor with that
    ancestor's own, so the number of passes is logarithmic in the depth. Resolved nodes are not
    rewritten in later passes.
    """
    resolved_dfs = [
        parents.filter("parent IS NULL").selectExpr("node", "node AS root", "0 AS hops")
    ]
    state = parents.filter("parent IS NOT NULL").selectExpr(
        "node", "parent AS root", "1 AS hops", "false AS done"
    )
    for _ in range(_MAX_CLIMBING_PASSES):
        ancestors = union_all([state, *resolved_dfs[1:]]).toDF(
            "via", "via_root", "via_hops", "via_done"
        )
        for _ in range(_CLIMBS_PER_PASS):
            state = state.join(ancestors, F.expr("root = via"), "left").selectExpr(
                "node",
                "coalesce(via_root, root) AS root",
                "hops + coalesce(via_hops, 0) AS hops",
                "done OR coalesce(via_done, true) AS done",
            )
        state, progress = materialize_and_measure(state, open="count_if(NOT done)")
        resolved_dfs.append(state.filter("done"))
        if progress["open"] == 0:
            return union_all(resolved_dfs).drop("done")
        state = state.filter("NOT done")
    raise ValueError("the parents form a cycle")


def _propagate_along_edges(
    state: DataFrame, transitions: DataFrame, condition: str = "true"
) -> GroupedData:
    """Join each node's state to its outgoing edges and group by the destination ``node``.

    The join is null-safe so that Spark can split skewed keys; see :func:`null_safe_join`.
    """
    return transitions.join(state, F.expr(f"src <=> node AND ({condition})")).groupBy(
        *named_columns(node="dst")
    )


def _compute_term_weights(term_totals: list[float]) -> list[float]:
    """Compute the weight of each PageRank term so that the scores sum to 1 after every step."""
    weights: list[float] = []
    for _ in term_totals:
        propagated_mass = sum(
            weight * total for weight, total in zip(weights, term_totals[1:])
        )
        weights.insert(0, (1 - propagated_mass) / term_totals[0])
    return weights


def _two_hop_paths(paths: DataFrame) -> DataFrame:
    """Self-join ``paths`` to build two-hop paths. The input must have few paths per destination."""
    joined = null_safe_join(
        paths.toDF("via", "dst", "second"), paths.toDF("src", "via", "first"), ["via"]
    )
    by_endpoints = joined.filter("src != dst").groupBy("src", "dst")
    return _limit_paths_per_target(
        by_endpoints.agg(*named_columns(length="min(first + second)"))
    )


def _limit_paths_per_target(paths: DataFrame) -> DataFrame:
    return top_per_group(paths, _SHORTCUTS_PER_NODE, ["dst"], ["src"]).drop("rank")


def _relabel_nodes(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their new labels, leaving unmatched nodes unchanged."""
    joined = rows.join(
        labels.toDF("old_name", "new_name"), F.expr(f"{column} = old_name"), "left"
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).drop(
        "old_name", "new_name"
    )
