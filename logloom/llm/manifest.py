"""Merkle manifest: a single root digest for a corpus, with a short inclusion proof for each document.

Each source has a Merkle tree over its documents, ordered by id. The roots of those trees, ordered by
source, are the leaves of a top-level tree. Each node is the SHA-256 of up to ``fan_out`` consecutive
digests from the level below, encoded as lowercase hex.

Only every ``stride``-th level is stored; a stored level is called a *tier*. Each node in a tier is the root
of an aligned subtree over at most ``fan_out ** stride`` nodes of the tier below. Proof extraction rebuilds
the subtrees along each proof path from the stored nodes, reads the sibling digests and discards the rest.
No group is larger than one subtree, and the upper part of a proof is shuffled once per subtree rather than
once per document::

    <folder>/manifest.json      root digest and tree parameters; written last
    <folder>/tier-0/            the leaves, with ``doc_id`` and ``source``
    <folder>/tier-<n>/          ``(tree, position, width, digest)``; ``width`` is the tree's node count in this tier
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.sql import extend, literal, named_columns, quote_identifiers
from logloom.llm.columns import (
    with_materialized_columns,
    restored,
    with_working_columns,
)
from logloom.operators.joins import null_safe_join
from logloom.sources.filesystem import Location, StoragePath
from logloom.sources.scratch import Workspace, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TOP_TREE_ID = "-1L"
_NODE_SCHEMA = "tree BIGINT, position BIGINT, width BIGINT, digest STRING"
_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before STRING, after STRING>>)"


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``subroot_tier`` holds the per-source roots; ``root_tier`` holds only the overall root."""

    folder: str
    fields: Sequence[str]
    fan_out: int
    stride: int
    subroot_tier: int
    root_tier: int
    root: str | None = None

    def leaves(self, spark: SparkSession) -> DataFrame:
        """Return ``(doc_id, source, leaf, tree, position)`` for every document in the manifest."""
        leaves_df = spark.read.schema(
            f"doc_id BIGINT, source STRING, {_NODE_SCHEMA}"
        ).parquet(f"{self.folder}/tier-0")
        return leaves_df.selectExpr(
            "doc_id", "source", "digest AS leaf", "tree", "position"
        )

    def nodes(self, spark: SparkSession, tier: int) -> DataFrame:
        """Read the stored nodes of one tier."""
        return spark.read.schema(_NODE_SCHEMA).parquet(f"{self.folder}/tier-{tier}")

    def parent(self, tier: int) -> dict[str, str]:
        """Return SQL expressions that map a node's ``(tree, position)`` to its subtree root in the next tier."""
        if tier + 1 == self.subroot_tier:
            return {"parent_tree": _TOP_TREE_ID, "parent_position": "tree"}
        return {
            "parent_tree": "tree",
            "parent_position": f"position div {self.fan_out**self.stride}",
        }


def leaf_digest(fields: Sequence[str] = FIELDS) -> str:
    """Return a SQL expression that hashes a row, encoding each field as ``<UTF-8 length>:<text>``, or ``-`` if null."""
    values = (f"string({quote_identifiers(field)})" for field in fields)
    length_prefixed = (
        f"coalesce(concat(string(octet_length({value})), ':', {value}), '-')"
        for value in values
    )
    return f"sha2(concat({', '.join(length_prefixed)}), 256)"


def compute_root_from_proof(leaf: str, proof: str = "proof") -> str:
    """Return a SQL expression that recomputes the root from a leaf digest and its proof."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


def build_manifest(
    docs: DataFrame,
    folder: Location,
    fields: Sequence[str] = FIELDS,
    fan_out: int = 16,
    stride: int = 2,
) -> Manifest:
    """Build a Merkle manifest over the ``fields`` of every row and write it to a new or empty folder.

    Null sources and ids sort first, sources sort by their UTF-8 bytes, and ties on id are broken by digest.
    Duplicate rows become separate leaves. A single node is its own root, and an empty table has the root
    ``None``. Texts of any length are hashed in the task that reads them and are never shuffled.
    """
    if fan_out < 2 or stride < 1:
        raise ValueError(
            f"a tree needs a fan-out of 2 or more and a stride of 1 or more, not {fan_out} and {stride}"
        )
    spark = docs.sparkSession
    output_path = StoragePath(docs.sparkSession, folder)
    with Workspace() as workspace:
        digests_df = workspace.table(
            docs.select(
                *named_columns(
                    doc_id="bigint(doc_id)", source="source", digest=leaf_digest(fields)
                )
            )
        )
        ranked_df = _with_global_rank(
            digests_df, ["source", "doc_id", "digest"], workspace
        )
        sources_df, stats = workspace.measured_table(
            ranked_df.groupBy("source").agg(
                *named_columns(first_rank="min(rank)", width="count(*)")
            ),
            sources="count(*)",
            widest="coalesce(max(width), 0)",
        )
        joined_df = null_safe_join(
            ranked_df,
            _with_global_rank(sources_df, ["source"], workspace).withColumnRenamed(
                "rank", "tree"
            ),
            ["source"],
        )
        leaves_df = joined_df.selectExpr(
            "doc_id",
            "source",
            "tree",
            "rank - first_rank AS position",
            "width",
            "digest",
        )
        leaves_df.write.parquet(f"{output_path}/tier-0")

    subroot_tier = _count_tiers_to_root(stats["widest"], fan_out**stride)
    root_tier = subroot_tier + _count_tiers_to_root(stats["sources"], fan_out**stride)
    manifest = Manifest(
        str(output_path), list(fields), fan_out, stride, subroot_tier, root_tier
    )
    for tier in range(1, root_tier + 1):
        width_expr = (
            f"{stats['sources']}L" if tier == subroot_tier else f"width_{stride}"
        )
        tier_df = _rebuild_subtrees(
            manifest,
            extend(manifest.nodes(spark, tier - 1), **manifest.parent(tier - 1)),
        ).select(
            *named_columns(
                tree="parent_tree",
                position="parent_position",
                width=width_expr,
                digest=f"level_{stride}[0]",
            )
        )
        tier_df.write.parquet(f"{output_path}/tier-{tier}")
    root_row = manifest.nodes(spark, root_tier).first()
    manifest = replace(manifest, root=root_row and root_row.digest)
    metadata = {
        name: value for name, value in asdict(manifest).items() if name != "folder"
    }
    (output_path / "manifest.json").publish_text(json.dumps(metadata, indent=2))
    return manifest


def load_manifest(spark: SparkSession, folder: Location) -> Manifest:
    """Load a manifest written by :func:`build_manifest`. The folder may have been moved since it was written."""
    folder_path = StoragePath(spark, folder)
    return Manifest(
        str(folder_path), **json.loads((folder_path / "manifest.json").read_text())
    )


def extract_proofs(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Add ``subroot`` and ``proof`` to a subset of :meth:`Manifest.leaves`, which may have extra columns.

    A proof has one step per level from the leaf to the root. Each step holds the concatenated sibling
    digests ``before`` and ``after`` the node. Only the subtrees above the given leaves are rebuilt. Rows
    that are not leaves of the manifest get nulls.
    """
    return restored(
        _with_proofs(
            manifest, with_working_columns(leaves, tree="tree", position="position"), 0
        ),
        "subroot",
        "proof",
    )


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify each row, returning ``doc_id``, its recorded ``leaf``, ``subroot``, ``root`` and ``proof``, and the result.

    ``folded_root`` is the root recomputed from the row's current content and its proof, and ``verified`` is
    true if it equals the manifest root. If several leaves share an id, the row is matched to the first with
    the same digest, falling back to the first with that id. A row with an unknown id gets only ``root`` and
    fails verification.
    """
    spark = docs.sparkSession
    leaves_df = manifest.leaves(spark)
    by_digest_df = leaves_df.groupBy(*named_columns(digest="leaf")).agg(
        *named_columns(tree="min(tree)", position="min(position)")
    )
    by_id_df = leaves_df.groupBy("doc_id").agg(
        *named_columns(namesake="min(struct(tree, position, leaf))")
    )
    digests_df = docs.select(
        *named_columns(doc_id="bigint(doc_id)", digest=leaf_digest(manifest.fields))
    )
    matched_df = null_safe_join(
        null_safe_join(digests_df, by_digest_df, ["digest"], "left"),
        by_id_df,
        ["doc_id"],
        "left",
    ).select(
        "doc_id",
        "digest",
        *named_columns(
            place="IF(tree IS NULL, namesake, struct(tree, position, digest AS leaf))"
        ),
    )
    proofs_df = extract_proofs(
        manifest, materialize(matched_df.select("doc_id", "digest", "place.*"))
    )
    return extend(
        proofs_df,
        root=f"string({literal(manifest.root)})",
        folded_root=compute_root_from_proof("digest"),
        verified="coalesce(folded_root = root, false)",
    ).select("doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified")


def _with_proofs(manifest: Manifest, requested_df: DataFrame, tier: int) -> DataFrame:
    """Add ``proof`` and ``subroot`` to rows that reference a tier's nodes by ``(tree, position)``."""
    if tier == manifest.root_tier:
        return extend(requested_df, proof=_EMPTY_PROOF, subroot="string(NULL)")
    parent_exprs = manifest.parent(tier)
    fan_out = manifest.fan_out
    join_keys = list(parent_exprs)
    requested_df = extend(requested_df, **parent_exprs)
    parent_proofs_df = _with_proofs(
        manifest,
        requested_df.select(*join_keys).distinct().toDF("tree", "position"),
        tier + 1,
    )
    nodes_df = extend(manifest.nodes(requested_df.sparkSession, tier), **parent_exprs)
    subtrees_df = _rebuild_subtrees(
        manifest,
        nodes_df.join(
            requested_df.select(*join_keys).distinct(), join_keys, "left_semi"
        ),
    )
    subtrees_df = subtrees_df.join(
        parent_proofs_df.toDF(*join_keys, "upper_proof", "upper_subroot"), join_keys
    )

    local_index = f"int(position % {fan_out**manifest.stride})"
    steps = []
    for level in range(manifest.stride):
        sibling_group = (
            f"get(runs_{level}, int({local_index} div {fan_out ** (level + 1)}))"
        )
        offset = f"int({local_index} div {fan_out**level} % {fan_out}) * 64"
        siblings = f"struct(left({sibling_group}, {offset}) AS before, substr({sibling_group}, {offset} + 65) AS after)"
        steps.append(f"IF(width_{level} > 1, array({siblings}), {_EMPTY_PROOF})")
    subroot = (
        f"get(level_0, {local_index})"
        if tier == manifest.subroot_tier
        else "upper_subroot"
    )
    # Force a sort-merge join: each subtree row holds hundreds of digests, which the broadcast size estimate misses.
    return null_safe_join(
        requested_df, subtrees_df.hint("merge"), join_keys, "left"
    ).select(
        *(
            quote_identifiers(column)
            for column in requested_df.columns
            if column not in join_keys
        ),
        *named_columns(
            proof=f"IF({local_index} < size(level_0), concat({', '.join(steps)}, upper_proof), NULL)",
            subroot=subroot,
        ),
    )


def _rebuild_subtrees(manifest: Manifest, nodes: DataFrame) -> DataFrame:
    """Group stored nodes by parent and rebuild every level of each subtree, returning one row per parent.

    ``level_<n>`` holds the digests ``n`` levels above the stored nodes, ``runs_<n>`` holds those digests
    concatenated per parent, and ``width_<n>`` is the node count of that level across the whole tree. A level
    with a single node is not hashed again.
    """
    fan_out = manifest.fan_out
    subtrees_df = nodes.groupBy("parent_tree", "parent_position").agg(
        *named_columns(
            width_0="max(width)",
            level_0="sort_array(collect_list(struct(position, digest))).digest",
        )
    )
    for level in range(manifest.stride):
        digests_col = f"level_{level}"
        concat_lambda = (
            f"first -> array_join(slice({digests_col}, first, {fan_out}), '')"
        )
        sibling_group_exprs = {
            f"runs_{level}": f"transform(sequence(1, size({digests_col}), {fan_out}), {concat_lambda})"
        }
        next_level_exprs = {
            f"level_{level + 1}": f"IF(width_{level} > 1, transform(runs_{level}, run -> sha2(run, 256)), {digests_col})",
            f"width_{level + 1}": f"(width_{level} + {fan_out - 1}) div {fan_out}",
        }
        subtrees_df = with_materialized_columns(
            extend(subtrees_df, **sibling_group_exprs), **next_level_exprs
        )
    return subtrees_df


def _count_tiers_to_root(num_nodes: int, subtree_size: int) -> int:
    """Return the number of tiers (at least one) needed to reduce ``num_nodes`` nodes to a single root."""
    return (
        1
        if num_nodes <= subtree_size
        else 1 + _count_tiers_to_root(-(-num_nodes // subtree_size), subtree_size)
    )


def _with_global_rank(
    df: DataFrame, order_by: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Add a consecutive, zero-based ``rank``. Rows are range-partitioned, and only per-partition counts are gathered."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = workspace.table(
        extend(
            sorted_df,
            slice="spark_partition_id()",
            serial="monotonically_increasing_id()",
        )
    )
    offsets_df = (
        indexed_df.groupBy("slice")
        .agg(*named_columns(size="count(*)", first_serial="min(serial)"))
        .select(
            "slice",
            *named_columns(
                shift="sum(size) OVER (ORDER BY slice) - size - first_serial"
            ),
        )
    )
    return indexed_df.join(F.broadcast(offsets_df), "slice").select(
        *df.columns, *named_columns(rank="serial + shift")
    )
