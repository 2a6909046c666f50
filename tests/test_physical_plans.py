"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import DataFrame

from logloom import analyze_logs
from logloom.jobs import ingest
from logloom.operators import graphs
from logloom.operators.joins import with_share, with_site
from logloom.plans import (
    clients,
    content,
    counts,
    loads,
    networks,
    parsing,
    reports,
    sketches,
    traffic,
)
from logloom.sources.scratch import Workspace
from logloom.sources.tables import load_table
from tests.builders import make_df, log_line
from tests.comparison import get_executed_plan

# HotSpot does not JIT-compile methods larger than this, so they run interpreted.
JIT_LIMIT_BYTES = 8_000


@pytest.mark.parametrize(
    "query",
    [
        reports.fleet_report,
        networks.heavy_subnets,
        sketches.approx_unique_counts,
        content.top_request_fields,
        content.referrer_sources,
        traffic.host_silences,
    ],
)
def test_totals_and_details_share_one_scan(spark, sample_dir, query):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(query(spark, sample_dir))
    )
    assert len([columns for columns in scans if "site" not in columns]) == 1


def test_report_scans_log_files_once(spark, tmp_path):
    (tmp_path / "a.log").write_text(log_line())
    assert get_executed_plan(analyze_logs(spark, tmp_path)).count("FileScan text") == 1


def test_report_applies_top_n_limit_before_second_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(reports.fleet_report(spark, sample_dir)),
    )


def plan_before_first_shuffle(df: DataFrame) -> str:
    return get_executed_plan(df).rpartition("Exchange ")[2]


@pytest.mark.parametrize("query", [loads.archive_lines, clients.client_sessions])
def test_raw_rows_are_hash_aggregated_without_sorting(spark, sample_dir, query):
    plan = plan_before_first_shuffle(query(spark, sample_dir))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_ingest_deduplicates_lines_without_sorting(
    spark, sample_dir, tmp_path, monkeypatch
):
    plans = []
    original_writer = ingest.partitioned_writer

    def spy_writer(df, *columns):
        plans.append(get_executed_plan(df))
        return original_writer(df, *columns)

    monkeypatch.setattr(ingest, "partitioned_writer", spy_writer)
    ingest.ingest_lines(load_table(spark, sample_dir, "access_lines"), tmp_path)
    assert "HashAggregate" in plans[0] and "Sort" not in plans[0]


def test_unused_fields_are_pruned_from_parsing(spark, sample_dir):
    plan = get_executed_plan(counts.hits_by_status(spark, sample_dir))
    assert "ReadSchema: struct<raw_line:string>" in plan
    assert "timestamp" not in plan and "_groups" not in plan


@pytest.mark.parametrize(
    "query",
    [
        parsing.log_parse,
        parsing.log_parse_clean,
        reports.fleet_report,
        loads.export_losses,
    ],
)
def test_parser_codegen_stays_within_jit_limit(
    spark, sample_dir, configure, capsys, query
):
    configure("spark.sql.adaptive.enabled", False)
    query(spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_LIMIT_BYTES


@pytest.fixture
def hot_rows(spark, configure) -> DataFrame:
    """Disable automatic broadcast joins and return a skewed DataFrame where a third of the rows share one key."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    ids_df = spark.range(90_000)
    return ids_df.selectExpr(
        "IF(id % 3 = 0, 1, id) AS host_id", "xxhash64(id) div 1000000 AS hits"
    )


def test_with_share_uses_skew_join_for_hot_key(hot_rows):
    assert "skew=true" in get_executed_plan(with_share(hot_rows, "hits", ["host_id"]))


def test_with_site_uses_skew_join_when_hosts_cannot_be_broadcast(spark, hot_rows):
    assert "skew=true" in get_executed_plan(
        with_site(hot_rows, make_df(spark, "web_hosts", [(1, "web1", None)]))
    )


def test_page_rank_uses_skew_join_for_hub_node_in_every_iteration(
    hot_rows, monkeypatch
):
    plans = []
    original_measured_table = Workspace.measured_table

    def spy_measured_table(workspace, df, **aggregates):
        plans.append(get_executed_plan(df))
        return original_measured_table(workspace, df, **aggregates)

    monkeypatch.setattr(Workspace, "measured_table", spy_measured_table)
    nodes = hot_rows.selectExpr("explode(array(host_id, hits)) AS node").distinct()
    graphs.page_rank(
        hot_rows.selectExpr("1L AS src", "hits AS dst", "1 AS weight"),
        nodes,
        iterations=3,
    )
    assert plans[-1].count("skew=true") == 3
