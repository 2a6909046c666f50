"""Tests for the persisted manifest and its regenerated proofs, checked against in-memory Merkle trees."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from logloom.llm.manifest import (
    build_manifest,
    extract_proofs,
    load_manifest,
    verify_documents,
)
from tests.builders import make_df, count_rows_on_disk, collect_sorted
from tests.llm.brute_force import leaf_of, reference_manifest
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    DOCUMENTS_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    collect_dicts,
)

# The last two source names sort in opposite orders in UTF-8 and UTF-16.
SOURCE_SIZES = {
    None: 17,
    "": 1,
    "Web": 16,
    "books": 256,
    "web": 700,
    "～": 257,
    "\U0001f600": 2,
}


def make_corpus(spark, source_sizes=SOURCE_SIZES):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n * 7919 % 2003 - 9, f"Téxt {n}", "en", s, 6) for n, s in enumerate(sources)],
    )


def collect_proofs(spark, manifest) -> list[dict]:
    proofs = collect_dicts(extract_proofs(manifest, manifest.leaves(spark)))
    proofs.sort(key=lambda row: (row["tree"], row["position"]))
    return [
        {name: row[name] for name in ("doc_id", "leaf", "subroot", "proof")}
        for row in proofs
    ]


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    return build_manifest(make_corpus(spark), tmp_path_factory.mktemp("manifest"))


@pytest.mark.parametrize(("fan_out", "stride"), [(16, 2), (6, 1), (3, 3)])
def test_regenerated_proofs_match_reference_tree(
    spark, tmp_path, configure, fan_out, stride
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    result = build_manifest(
        make_corpus(spark), tmp_path, fan_out=fan_out, stride=stride
    )
    assert (result.root, collect_proofs(spark, result)) == reference_manifest(
        collect_dicts(make_corpus(spark)), fan_out
    )


def test_persists_every_second_level_and_rejects_overwrite(spark, manifest):
    manifest_dir = Path(manifest.folder.removeprefix("file:"))
    assert [
        count_rows_on_disk(tier) for tier in sorted(manifest_dir.glob("tier-*"))
    ] == [1249, 10, 7, 1]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        build_manifest(documents(spark, ["other"]), manifest_dir)
    assert load_manifest(spark, manifest_dir) == manifest


def test_extract_proofs_for_selected_leaves_preserves_extra_columns(spark, manifest):
    extra_columns = (
        f"'mine' AS `{name}`" for name in (*COLLIDING_COLUMNS, "parent_tree", "level_0")
    )
    requested_df = make_df(
        spark, "tree BIGINT, position BIGINT", [(4, 699), (4, 700), (9, 0)]
    ).selectExpr("*", *extra_columns)
    rows = collect_dicts(
        extract_proofs(manifest, requested_df).orderBy("tree", "position")
    )
    assert_extra_columns_preserved(rows)
    assert [row["proof"] for row in rows] == [
        reference_manifest(collect_dicts(make_corpus(spark)))[1][989]["proof"],
        None,
        None,
    ]


def test_modified_and_unknown_documents_fail_verification(spark, manifest):
    rows = sorted(collect_dicts(make_corpus(spark)), key=lambda row: row["doc_id"])[:6]
    changes = [
        {},
        {"text": "téxt"},
        {"lang": None},
        {"source": "moved"},
        {"n_chars": 7},
        {"doc_id": 10**6},
    ]
    modified_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [row | change for row, change in zip(rows, changes, strict=True)],
    )
    results = collect_sorted(
        verify_documents(manifest, modified_df).select(
            "doc_id", "leaf", "root", "folded_root", "verified"
        )
    )
    assert [row[1] for row in results] == [*map(leaf_of, rows[:5]), None]
    assert [row[4] for row in results] == [True] + [False] * 5
    assert {row[2] for row in results} == {manifest.root} and len(
        {row[3] for row in results}
    ) == 6


def test_edge_case_rows_match_reference_and_pass_verification(spark, tmp_path):
    docs_df = edge_case_documents(spark).selectExpr(
        "*", "'mine' AS digest", "'mine' AS tree"
    )
    result = build_manifest(docs_df, tmp_path)
    assert (result.root, collect_proofs(spark, result)) == reference_manifest(
        collect_dicts(docs_df)
    )
    verified_rows = collect_sorted(
        verify_documents(result, docs_df).select("leaf", "verified")
    )
    assert verified_rows == sorted(
        (leaf_of(row), True) for row in collect_dicts(docs_df)
    )


def test_single_leaf_is_root_and_empty_input_has_no_root(spark, tmp_path):
    single_doc_df = documents(spark, ["only"])
    (row,) = collect_dicts(
        verify_documents(
            build_manifest(single_doc_df, tmp_path / "lone"), single_doc_df
        )
    )
    assert (row["leaf"], row["subroot"], row["proof"], row["verified"]) == (
        row["root"],
        row["root"],
        [],
        True,
    )
    empty_manifest = build_manifest(documents(spark, []), tmp_path / "empty")
    assert empty_manifest.root is None
    assert collect_dicts(verify_documents(empty_manifest, documents(spark, []))) == []
    assert [
        row["verified"]
        for row in collect_dicts(verify_documents(empty_manifest, single_doc_df))
    ] == [False]
