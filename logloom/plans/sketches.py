"""Query plans for approximate aggregations using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from logloom.analytics import sketches
from logloom.functions.sql import named_columns
from logloom.functions.urls import request_path
from logloom.plans.inputs import (
    read_archived_requests,
    read_logged_requests,
    read_site_requests,
)
from logloom.sources.outputs import overwrite_table
from logloom.sources.scratch import create_scratch_dir


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients, user agents and URIs in valid requests, per host and overall."""
    return sketches.approx_distinct_counts(read_logged_requests(spark, data_dir))


def approx_unique_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct clients per site using only stored daily sketches."""
    daily_sketches_df = sketches.daily_client_sketches(
        read_site_requests(spark, data_dir)
    )
    return sketches.merge_client_sketches(
        overwrite_table(daily_sketches_df, create_scratch_dir(spark))
    )


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter clients (at least 0.2% of valid requests) without keeping a counter for every client."""
    return sketches.heavy_hitter_clients(read_logged_requests(spark, data_dir))


def approx_tally_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the request count of each archived path from a stored count-min sketch."""
    paths_df = read_archived_requests(spark, data_dir).select(
        *named_columns(path=request_path("uri"))
    )
    sketch_df = overwrite_table(
        sketches.build_count_min_sketch(paths_df, "path"), create_scratch_dir(spark)
    )
    return sketches.query_count_min_sketch(sketch_df, paths_df.distinct(), "path")


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of response size per site and day."""
    return sketches.size_quantiles(read_site_requests(spark, data_dir))


def approx_site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of clients shared by each pair of sites."""
    return sketches.site_overlap(read_site_requests(spark, data_dir))
