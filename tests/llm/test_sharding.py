"""Tests for sharding with jump consistent hashing."""

from collections import Counter

import numpy as np
import pytest

from logloom.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.builders import count_rows_on_disk, collect_sorted
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
    collect_dicts,
)


def reference_shard(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.append(
        np.random.default_rng(0).integers(-(2**63), 2**63, 300), [0, -1, 2**63 - 1]
    )
    assert jump_hash(keys, shards).tolist() == [
        reference_shard(int(key) % 2**64, shards) for key in keys
    ]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_counts_df = (
        find_rows_to_reshard(spark.range(34_000), 16, 17, key="id")
        .groupBy("new_shard")
        .count()
    )
    assert collect_sorted(moved_counts_df) == [(16, pytest.approx(2_000, rel=0.1))]


def test_shards_are_balanced_and_slots_are_independent_of_partitioning(
    spark, configure
):
    docs_df = spark.range(8_000).toDF("doc_id")
    assignments = collect_sorted(assign_shards(docs_df, 4))
    shard_sizes = Counter(shard for _, shard, _ in assignments)
    assert sorted(shard_sizes.values()) == pytest.approx([2_000] * 4, rel=0.1)
    assert {row[1:] for row in assignments} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }
    configure("spark.sql.shuffle.partitions", 37)
    assert collect_sorted(assign_shards(docs_df.repartition(5), 4)) == assignments


def test_int_and_bigint_keys_get_same_assignments(spark):
    bigint_df, int_df = (
        spark.range(-500, 500).selectExpr(f"{dtype}(id) AS doc_id")
        for dtype in ("bigint", "int")
    )
    assert collect_sorted(assign_shards(bigint_df, 16)) == collect_sorted(
        assign_shards(int_df, 16)
    )


def test_hot_key_maps_to_one_shard_but_spreads_across_tasks(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = spark.range(3_000).selectExpr("id AS doc_id", "'web' AS source")
    shard_tasks_df = (
        assign_shards(docs_df, 4, key="source")
        .selectExpr("shard", "spark_partition_id() AS task")
        .distinct()
    )
    [shard] = {shard for shard, _ in collect_sorted(shard_tasks_df)}
    assert len(collect_sorted(shard_tasks_df)) > 2
    write_shards(docs_df, 4, tmp_path, key="source")
    assert count_rows_on_disk(tmp_path / f"shard={shard}") == 3_000


def test_edge_case_rows_get_unique_slots(spark):
    rows = collect_dicts(
        assign_shards(edge_case_documents(spark).selectExpr("*", "'old' AS shard"), 2)
    )
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(edge_case_rows())
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len(
        dict(edge_case_rows())
    )
    assert_extra_columns_preserved(rows)
    assert collect_dicts(assign_shards(documents(spark, []), 2)) == []


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
