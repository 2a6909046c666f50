"""Exact Jaccard similarity join over word n-gram sets, using distributed prefix trees.

1. Documents with identical shingle sets are deduplicated into a single *node*.
2. Similar sets share several shingles in their short prefixes (see ``jaccard_homes``). Nodes whose prefix
   shingles are almost all unique are pruned, which eliminates most of a corpus.
3. Exact shingle frequencies are computed for the remaining nodes, and their prefixes are rebuilt rarest
   first. Templates and boilerplate therefore yield no candidates unless they make up nearly the whole set.
4. Nodes are stored in buckets (the ``home`` column) and probe other buckets. A bucket's stored sets are
   indexed in a trie, which its probes traverse (see ``prefix_tree``). An oversized bucket is split into a
   grid of bounded *cells*: partitions of stored sets (``block``) by partitions of probes (``lane``).

Shingle sets are defined in ``shingles``. Hashes only select candidates; every match is verified on the words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from logloom.functions.sql import extend, named_columns
from logloom.llm.batches import split_batches, spread
from logloom.llm.columns import IDENTITY_COLUMNS, restored, with_identity
from logloom.llm.jaccard_homes import PrefixFilter, count_frequent_shingles
from logloom.llm.prefix_tree import find_similar_sets
from logloom.llm.shingles import exact_shingle_sets, hashed_shingle_sets
from logloom.operators.graphs import connected_components
from logloom.operators.joins import null_safe_join
from logloom.operators.ranking import top_per_group
from logloom.sources.scratch import Workspace, materialize
from logloom.tasks import Batches, Columns, map_partitions, iter_tuples

_NUM_ANCHORS = 16
# Sets per block or lane: bucket assignments per shuffle partition, clamped to this range (fewer for large sets).
_FEWEST_SETS, _MOST_SETS = 32, 1000
_CELL_KEY = ("home", "block", "lane")


def find_jaccard_pairs(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    cell_shingles: int = 200_000,
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct shingle sets and the mapping from documents to sets.

    Pairs are unique ``(left_id, right_id, overlap, similarity)`` rows, with each set identified by its smallest
    document id. The mapping has ``(doc_id, set_id)`` for every input row; ``set_id`` is null if it has no words.
    A cluster of near-duplicates has quadratically many pairs; :func:`find_jaccard_components` avoids listing them.
    """
    with Workspace() as workspace:
        plan = _JoinPlan(docs, words, threshold, cell_shingles, workspace)
        matches = plan.run(
            _replicate_to_cells(plan.grid(plan.seats)),
            plan.tasks.list_links,
            "overlap BIGINT",
        )
        pairs = matches.distinct()
        for side in ("src", "dst"):
            sets = plan.nodes.select("node", "first_id", "size").toDF(
                side, f"{side}_id", f"{side}_size"
            )
            pairs = null_safe_join(pairs, sets, [side])
        pairs = pairs.select(
            *named_columns(
                left_id="least(src_id, dst_id)",
                right_id="greatest(src_id, dst_id)",
                overlap="overlap",
                similarity="overlap / (src_size + dst_size - overlap)",
            )
        )
        sets = plan.nodes.selectExpr("digest", "first_id AS set_id")
        members = null_safe_join(plan.signatures, sets, ["digest"], "left").select(
            "doc_id", "set_id"
        )
        return materialize(pairs), materialize(members)


def find_jaccard_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    cell_shingles: int = 200_000,
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id)`` for every row; other columns are ignored.

    Two documents share an edge if the Jaccard similarity of their sets is at least ``threshold``, and
    ``component_id`` is the smallest id in the connected component. Null, empty and whitespace-only texts
    have no shingles and match nothing. A null id is never the ``component_id`` if a non-null id is available.
    Very long texts are compared in full, in cells that hold fewer sets.

    In an oversized bucket, all sets are first compared with a few anchors. This connects nearly all of a large
    near-duplicate cluster, and pairs within that component are then skipped, keeping the work linear in its size.
    """
    with Workspace() as workspace:
        plan = _JoinPlan(docs, words, threshold, cell_shingles, workspace)
        grid, grid_stats = workspace.measured_table(
            plan.grid(plan.seats), lanes="max(lanes)"
        )
        spanning_args = plan.tasks.span_links, "home BIGINT"
        edges = plan.run(_build_anchor_cells(grid), *spanning_args)
        if (grid_stats["lanes"] or 0) > 1:
            edges = workspace.table(edges)
            unresolved = workspace.table(
                _assign_unresolved_nodes(grid.filter("lanes > 1"), edges)
            )
            edges = edges.union(
                plan.run(_replicate_to_cells(plan.grid(unresolved)), *spanning_args)
            )
        components = connected_components(edges)

        sets = plan.nodes.join(components, "node", "left").selectExpr(
            "digest", "first_id", "coalesce(component, node) AS component"
        )
        component_ids = sets.groupBy("component").agg(
            *named_columns(class_id="min(first_id)")
        )
        rows = null_safe_join(
            plan.signatures,
            null_safe_join(sets, component_ids, ["component"]),
            ["digest"],
            "left",
        )
        return materialize(
            rows.select(
                *IDENTITY_COLUMNS,
                *named_columns(
                    n_shingles="size", component_id="coalesce(class_id, doc_id)"
                ),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component of :func:`find_jaccard_components`.

    All columns are preserved. Rows with the same id and text are deduplicated.
    """
    representatives = find_jaccard_components(docs, words, threshold).filter(
        "doc_id <=> component_id"
    )
    # Use the same key for the join and the window so that the texts are shuffled only once.
    identity = f"struct({', '.join(IDENTITY_COLUMNS)})"
    retained = extend(with_identity(docs), identity=identity).join(
        representatives.select(*named_columns(identity=identity)),
        "identity",
        "left_semi",
    )
    return restored(
        extend(
            retained, copy="row_number() OVER (PARTITION BY identity ORDER BY 0)"
        ).filter("copy = 1")
    )


@dataclass(frozen=True)
class _ExecutorTasks:
    """Executor-side partition functions. Cell rows are ``(home, block, lane, node, stored, probes, text)``."""

    words: int
    prefixes: PrefixFilter

    def sign(self, batches: Batches) -> Iterator[Columns]:
        """Yield each document's signature: the size, digest and prefix of its shingle set."""
        for batch in split_batches(batches):
            sets = hashed_shingle_sets(batch["text"], self.words)
            yield (
                batch["doc_id"],
                batch["text_hash"],
                [len(shingles) for shingles in sets],
                [
                    xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ],
                [shingles[: self.prefixes.length(len(shingles))] for shingles in sets],
            )

    def list_shingles(self, batches: Batches) -> Iterator[Columns]:
        """Yield each node's full set of hashed shingles."""
        for batch in split_batches(batches):
            yield batch["node"], hashed_shingle_sets(batch["text"], self.words)

    def list_links(self, batches: Batches) -> Iterator[Columns]:
        """Yield every edge in each cell, with its overlap."""
        for _, nodes, matches in self._join_cells(batches):
            for index, neighbors, overlaps in matches:
                endpoints = nodes[index], nodes[neighbors]
                yield np.minimum(*endpoints), np.maximum(*endpoints), overlaps

    def span_links(self, batches: Batches) -> Iterator[Columns]:
        """Yield a spanning forest of each cell, preserving connectivity with at most one edge per node.

        Each edge points to the first node of its component in the cell and includes the cell's bucket.
        """

        def build_spanning_forest(
            bucket: int, nodes: np.ndarray, matches: Iterator
        ) -> np.ndarray:
            roots = np.arange(len(nodes))
            for index, neighbors, _ in matches:
                merge_mask = np.zeros(len(nodes), bool)
                merge_mask[roots[neighbors]] = merge_mask[roots[index]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
            edges = np.stack([nodes, nodes[roots], np.full(len(nodes), bucket)])
            return edges[:, roots != np.arange(len(nodes))]

        for forests in batched(
            (build_spanning_forest(*cell) for cell in self._join_cells(batches)), 1000
        ):
            yield np.hstack(forests)

    def _join_cells(
        self, batches: Batches
    ) -> Iterator[tuple[int, np.ndarray, Iterator]]:
        for (bucket, *_), cell in groupby(
            iter_tuples(split_batches(batches)), itemgetter(0, 1, 2)
        ):
            *_, nodes, stored, probes, texts = zip(*cell, strict=True)
            if any(stored) and any(probes):
                sets = exact_shingle_sets(list(texts), self.words)
                matches = find_similar_sets(
                    sets,
                    np.flatnonzero(stored),
                    np.flatnonzero(probes),
                    self.prefixes.threshold,
                )
                yield bucket, np.array(nodes), matches


class _JoinPlan:
    """Intermediate tables used to build the cells. ``seats`` holds the node-to-bucket assignments."""

    def __init__(
        self,
        docs: DataFrame,
        words: int,
        threshold: float,
        cell_shingles: int,
        workspace: Workspace,
    ) -> None:
        if words < 1 or cell_shingles < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "words and cell_shingles must be positive, and the threshold within (0, 1]"
            )
        texts = with_identity(spread(docs)).select(*IDENTITY_COLUMNS, "text")
        prefix_filter = PrefixFilter(Fraction(threshold).limit_denominator(1_000_000))
        self.tasks = _ExecutorTasks(words, prefix_filter)
        schema = "doc_id BIGINT, text_hash BIGINT, size BIGINT, digest BINARY, prefix ARRAY<BIGINT>"
        self.signatures = workspace.table(
            map_partitions(texts, self.tasks.sign, schema).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        self.nodes = (
            self.signatures.filter("size > 0")
            .groupBy("digest")
            .agg(
                *named_columns(
                    node="min(row)",
                    first_id="min(doc_id)",
                    size="min(size)",
                    prefix="first(prefix)",
                )
            )
        )
        candidates = prefix_filter.hopeful(
            self.nodes.selectExpr("node", "size", "explode(prefix) AS shingle")
        )
        candidate_keys = workspace.table(
            self.signatures.selectExpr(*IDENTITY_COLUMNS, "row AS node").join(
                candidates, "node", "left_semi"
            )
        )
        # Input rows with the same id and text all match the same node, so deduplicate after the join.
        candidate_texts = null_safe_join(
            texts, candidate_keys.hint("merge"), IDENTITY_COLUMNS
        )
        self._texts = workspace.table(
            candidate_texts.selectExpr("node", "binary(text) AS text").distinct()
        )

        sets = map_partitions(
            self._texts, self.tasks.list_shingles, "node BIGINT, shingles ARRAY<BIGINT>"
        )
        shingles = sets.selectExpr(
            "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
        )
        postings = workspace.table(
            prefix_filter.rarest_first(
                shingles, workspace.table(count_frequent_shingles(shingles))
            )
        )
        assignments = prefix_filter.seats(
            workspace.table(prefix_filter.with_homes(postings))
        )
        self.seats, stats = workspace.measured_table(assignments, seats="count(*)")

        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sets_per_block = min(
            max(stats["seats"] // num_partitions, _FEWEST_SETS), _MOST_SETS
        )
        self._load = f"least(size / {cell_shingles} + 1 / {sets_per_block}, 0.25D)"

    def grid(self, assignments: DataFrame) -> DataFrame:
        """Add each assignment's ``block`` and ``lane``, and its bucket's ``blocks`` and ``lanes`` counts."""
        grid_shapes = assignments.groupBy("home").agg(
            *named_columns(
                blocks=f"int(ceil(sum({self._load}) FILTER (WHERE stored)))",
                lanes=f"int(ceil(sum({self._load}) FILTER (WHERE probes)))",
                seated="count(*)",
            )
        )
        joined = null_safe_join(
            assignments,
            grid_shapes.filter("seated > 1 AND blocks > 0 AND lanes > 0"),
            ["home"],
        )
        return extend(
            joined,
            block="pmod(hash(node, 0), blocks)",
            lane="pmod(hash(node, 1), lanes)",
        )

    def run(self, cells: DataFrame, task: Callable, *extra_columns: str) -> DataFrame:
        """Join texts to ``(home, block, lane, rank, node, stored, probes)`` rows and run ``task`` over the cells."""
        partitioned = (
            cells.join(self._texts, "node")
            .repartition(*_CELL_KEY)
            .sortWithinPartitions(*_CELL_KEY, "rank", "node")
        )
        rows = partitioned.select(*_CELL_KEY, "node", "stored", "probes", "text")
        return map_partitions(
            rows, task, ", ".join(["src BIGINT", "dst BIGINT", *extra_columns])
        )


def _replicate_to_cells(grid: DataFrame) -> DataFrame:
    """Replicate each stored set to every cell in its block, and each probe to every cell in its lane."""
    block_cells = (
        "transform(sequence(0, lanes - 1), other -> struct(block, other AS lane))"
    )
    other_blocks = "array_remove(sequence(0, blocks - 1), IF(stored, block, -1))"
    lane_cells = f"transform({other_blocks}, other -> struct(other AS block, lane))"
    cells = (
        f"concat(IF(stored, {block_cells}, array()), IF(probes, {lane_cells}, array()))"
    )
    roles = {
        "stored": "stored AND cell.block = block",
        "probes": "probes AND cell.lane = lane",
    }
    return extend(grid, cell=f"explode({cells})").select(
        "home", "cell.*", "node", *named_columns(rank="0", **roles)
    )


def _build_anchor_cells(grid: DataFrame) -> DataFrame:
    """Build one cell per small bucket, and one per lane of an oversized bucket with its anchors ranked first.

    Anchors are the bucket's most representative sets, such as the original among its edited copies.
    """
    anchors = top_per_group(
        grid.filter("lanes > 1"), _NUM_ANCHORS, ["home"], ["-typical", "hash(node)"]
    )
    anchor_columns = {
        "block": "0",
        "lane": "explode(sequence(0, lanes - 1))",
        "rank": "rank",
    }
    member_columns = {
        "rank": f"{_NUM_ANCHORS + 1}",
        "stored": "stored OR lanes > 1",
        "probes": "lanes = 1",
    }
    members = grid.select(
        "home", "node", *named_columns(block="0", lane="lane", **member_columns)
    )
    return members.unionByName(
        anchors.select(
            "home",
            "node",
            *named_columns(**anchor_columns, stored="false", probes="true"),
        )
    )


def _assign_unresolved_nodes(grid: DataFrame, edges: DataFrame) -> DataFrame:
    """Return bucket assignments for pairs with a node not yet connected to the highest-degree anchor.

    Each bucket is split in two: unresolved nodes probe all stored sets, and resolved nodes probe only the
    unresolved stored sets.
    """
    top_anchors = (
        edges.groupBy("home", "dst")
        .count()
        .groupBy("home")
        .agg(*named_columns(dst="max(struct(count, dst)).dst"))
    )
    resolved = (
        null_safe_join(edges, top_anchors, ["home", "dst"])
        .selectExpr("home", "src AS node", "true AS settled")
        .distinct()
    )
    split_expr = """stack(2,
        xxhash64(home, 0), stored, settled IS NULL,
        xxhash64(home, 1), stored AND settled IS NULL, settled IS NOT NULL
    ) AS (home, stored, probes)"""
    return (
        grid.join(resolved, ["home", "node"], "left")
        .selectExpr("node", "size", split_expr)
        .filter("stored OR probes")
    )
