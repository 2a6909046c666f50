"""Read decompressed file headers in bulk from any file system. Files are opened only on executors."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.sql import named_columns
from logloom.operators.joins import union_all
from logloom.sources.aliases import MountTable, build_mount_tables, original_path_expr
from logloom.sources.arrow_files import ArrowPath
from logloom.sources.log_listing import LISTING_SCHEMA, IO_THREADS, iter_file_paths
from logloom.sources.scratch import MaterializedResult, materialize_and_measure
from logloom.tasks import Batches, Columns, map_partitions

HEADER_BYTES = 4


def materialize_with_headers(
    files_df: DataFrame, **aggregates: str
) -> MaterializedResult:
    """Materialize a listing with each file's first :data:`HEADER_BYTES` bytes as ``head``, and compute aggregates.

    Arrow reads many files per task. If it does not support the file system or codec, fall back to Hadoop's
    record reader, which runs one short task per file.
    """
    headers_df = map_partitions(
        files_df, _read_headers_with_arrow, f"{LISTING_SCHEMA}, head BINARY"
    )
    headers_df, metrics = materialize_and_measure(
        headers_df, **aggregates, unknown="count_if(head IS NULL)"
    )
    if not metrics["unknown"]:
        return headers_df, metrics
    mount_tables = build_mount_tables(
        iter_file_paths(headers_df.filter("head IS NULL"))
    )
    fallback_df = union_all(
        _read_headers_with_hadoop(files_df.sparkSession, mount_table)
        for mount_table in mount_tables
    )
    merged_df = headers_df.join(fallback_df, "file_path", "left").select(
        *files_df.columns, *named_columns(head="coalesce(head, start)")
    )
    return materialize_and_measure(merged_df, **aggregates)


def _read_headers_with_arrow(batches: Batches) -> Iterator[Columns]:
    def read_header(path: str, size: int) -> bytes | None:
        if not size:
            return b""
        if not ArrowPath.can_read(path):
            return None
        with ArrowPath(path).content() as stream:
            return stream.read(HEADER_BYTES)

    with ThreadPoolExecutor(IO_THREADS) as pool:
        for batch in batches:
            yield *batch.columns, list(
                pool.map(
                    read_header,
                    batch["file_path"].to_pylist(),
                    batch["size_bytes"].to_pylist(),
                )
            )


def _read_headers_with_hadoop(
    spark: SparkSession, mount_table: MountTable
) -> DataFrame:
    """Read headers via an RDD, since every DataFrame source either strips the byte order mark or loads the whole file."""
    bytes_rdd = spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.FixedLengthInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.BytesWritable",
        conf={
            **mount_table.settings,
            "fixedlengthinputformat.record.length": "1",
            "mapreduce.input.fileinputformat.inputdir": ",".join(mount_table.aliases),
            "mapreduce.input.fileinputformat.split.minsize": str(2**62),
        },
        batchSize=HEADER_BYTES,
    )
    headers_rdd = bytes_rdd.mapPartitions(
        lambda records: [(b"".join(byte for _, byte in islice(records, HEADER_BYTES)),)]
    )
    return headers_rdd.toDF("start BINARY").select(
        *named_columns(file_path=original_path_expr("input_file_name()")), "start"
    )
