"""Read and write access logs as text files.

Paths may be files, directories (searched recursively) or glob patterns. A file matched by several paths
is read once, and a path that matches nothing is an error. No file is silently skipped because of its name:
it is either read or reported in an error. Large files are split across tasks unless their extension
indicates compression.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.numbers import bytes_to_mib
from logloom.functions.sql import extend, literals, named_columns
from logloom.functions.text import line_size_bytes
from logloom.operators.joins import union_all
from logloom.operators.ordered import with_running_total
from logloom.sources.aliases import MountTable, build_mount_tables, original_path_expr
from logloom.sources.arrow_files import COMPRESSIONS
from logloom.sources.file_heads import materialize_with_headers
from logloom.sources.filesystem import Location, Locations
from logloom.sources.log_listing import (
    is_literal_path,
    list_log_files,
    iter_file_paths,
    resolve_paths,
)
from logloom.sources.outputs import overwrite_output
from logloom.sources.scratch import materialize
from logloom.sources.tables import empty_table

_IS_COMPRESSED = f"substring_index(file_path, '.', -1) IN ({literals(COMPRESSIONS)})"
_BYTE_ORDER_MARK = "X'EFBBBF'"
_HAS_BOM = f"startswith(head, {_BYTE_ORDER_MARK})"
_NEEDS_ALIAS = f"size_bytes > 0 AND (NOT is_plain OR {_HAS_BOM})"
# ``serial`` is consecutive within each input split.
_RAW_LINES_SCHEMA = (
    "file_path STRING, raw_line STRING, split_start BIGINT, serial BIGINT"
)


class LogFiles:
    """A listing of log files, all read with Spark's text reader and Hadoop's codecs.

    The read method is chosen per file. Files that Spark discovers under ``roots`` are read directly.
    The rest are read through an alias, and any byte order mark (BOM) stripped by the reader is restored.
    """

    def __init__(self, listing_df: DataFrame, roots: list[str] | None = None) -> None:
        self._spark = listing_df.sparkSession
        self._roots = [root for root in roots or [] if is_literal_path(root)]
        self._listing, self._totals = materialize_with_headers(
            (
                listing_df
                if self._roots
                else listing_df.withColumn("is_plain", F.lit(False))
            ),
            aliased=f"count_if({_NEEDS_ALIAS})",
            marked=f"count_if({_HAS_BOM})",
            size_bytes="coalesce(sum(size_bytes), 0)",
        )

    @classmethod
    def under(cls, spark: SparkSession, paths: Locations) -> "LogFiles":
        """List all files matched by ``paths``."""
        roots = resolve_paths(spark, paths)
        return cls(list_log_files(spark, roots), roots)

    @property
    def total_bytes(self) -> int:
        """The total stored size of all files."""
        return self._totals["size_bytes"]

    def sizes(self) -> DataFrame:
        """Return one ``(file_path, size_bytes)`` row per file, including empty files."""
        return self._listing.select("file_path", "size_bytes")

    def lines(self) -> DataFrame:
        """Return one ``(file_path, raw_line)`` row per line."""
        return self._placed_lines().select("file_path", "raw_line")

    def numbered_lines(self) -> DataFrame:
        """Return :meth:`lines` with a consecutive 1-based ``line_no``, as if the files were concatenated in path order.

        A first pass counts the lines in each split. The lines themselves are not sorted.
        """
        lines_df = self._placed_lines()
        split_keys = ["file_path", "split_start"]
        counts_df = lines_df.groupBy(*split_keys).agg(
            *named_columns(lines="count(*)", last_serial="max(serial)")
        )
        offsets_df = with_running_total(counts_df, split_keys, "lines").select(
            *split_keys, *named_columns(shift="running_total - last_serial")
        )
        return lines_df.join(materialize(offsets_df), split_keys).selectExpr(
            "serial + shift AS line_no", "file_path", "raw_line"
        )

    def with_text_sizes(self, file_stats_df: DataFrame) -> DataFrame:
        """Return each file's exact uncompressed size as ``text_bytes``, left-joined with ``file_stats_df``.

        ``file_stats_df`` has ``file_path`` and ``line_bytes``, the size of the file's lines with an LF after each.
        That overcounts by one if the final LF is missing, which the reader does not report, so compressed files are
        also split on spaces. No file ends in both characters, so the larger sum always overcounts by exactly one.
        """
        words_df = self._read_aliased(
            self._listing.filter(f"size_bytes > 0 AND {_IS_COMPRESSED}"), " "
        )
        word_bytes_df = words_df.groupBy("file_path").agg(
            *named_columns(word_bytes=f"sum({line_size_bytes('raw_line')})")
        )
        joined_df = (
            self.sizes()
            .join(file_stats_df, "file_path", "left")
            .join(word_bytes_df, "file_path", "left")
        )
        text_sizes_df = extend(
            joined_df,
            text_bytes=f"IF({_IS_COMPRESSED}, greatest(line_bytes, word_bytes, 1) - 1, size_bytes)",
        )
        return text_sizes_df.drop("word_bytes")

    def _placed_lines(self) -> DataFrame:
        aliased_files_df = self._listing.filter(_NEEDS_ALIAS)
        if not self._roots:
            return self._read_aliased(aliased_files_df, "\n")
        text_df = self._spark.read.text(
            self._roots, lineSep="\n", recursiveFileLookup=True
        )
        path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
        if not self._totals["aliased"]:
            return _select_raw_lines(text_df, path_expr)
        direct_df = text_df.filter(
            f"{path_expr} NOT IN ({literals(iter_file_paths(aliased_files_df))})"
        )
        return _select_raw_lines(direct_df, path_expr).union(
            self._read_aliased(aliased_files_df, "\n")
        )

    def _read_aliased(self, files_df: DataFrame, separator: str) -> DataFrame:
        def read_mount(mount: MountTable) -> DataFrame:
            text_df = self._spark.read.options(**mount.settings).text(
                mount.aliases, lineSep=separator
            )
            return _select_raw_lines(text_df, original_path_expr("_metadata.file_path"))

        dfs = [
            empty_table(self._spark, _RAW_LINES_SCHEMA),
            *map(
                read_mount,
                build_mount_tables(iter_file_paths(files_df.filter(f"NOT {_HAS_BOM}"))),
            ),
        ]
        if self._totals["marked"]:
            dfs += [
                _restore_bom(read_mount(mount))
                for mount in build_mount_tables(
                    iter_file_paths(files_df.filter(_HAS_BOM))
                )
            ]
            # The reader returns no rows for a file that contains only a BOM.
            bom_only_df = files_df.filter(f"head = {_BYTE_ORDER_MARK}")
            dfs += [
                bom_only_df.select(
                    "file_path",
                    *named_columns(
                        raw_line="string(head)", split_start="0L", serial="0L"
                    ),
                )
            ]
        return union_all(dfs)


def read_log_lines(spark: SparkSession, paths: Locations) -> DataFrame:
    """Return one ``(file_path, raw_line)`` row per line.

    LF is the only line terminator, so CRs are preserved, as is a byte order mark. A final line without
    an LF is included.
    """
    return LogFiles.under(spark, paths).lines()


def log_file_sizes(spark: SparkSession, paths: Locations) -> DataFrame:
    """Return one ``(file_path, size_bytes)`` row per file, including empty files."""
    return LogFiles.under(spark, paths).sizes()


def with_size_totals(sizes_df: DataFrame) -> DataFrame:
    """Add each row's ``size_bytes`` in MiB, and the total across all rows in bytes and MiB."""
    total_bytes = sizes_df.selectExpr("sum(size_bytes)").scalar()
    with_total_df = extend(sizes_df, size_mib=bytes_to_mib("size_bytes")).withColumn(
        "total_bytes", total_bytes
    )
    return extend(with_total_df, total_mib=bytes_to_mib("total_bytes"))


def write_log_lines(
    lines_df: DataFrame, output_path: Location, apart_by: str | None = None
) -> None:
    """Write the ``raw_line`` column as UTF-8 log files, overwriting previous output.

    If ``apart_by`` is set, the output is partitioned by that column into directories such as ``host_id=7``.
    """
    columns = [apart_by, "raw_line"] if apart_by else ["raw_line"]
    overwrite_output(
        lines_df.select(*columns), output_path, "text", partition_by=apart_by
    )


def partition_id_expr(column: str) -> str:
    """Build an expression that parses the partition id written by :func:`write_log_lines` from ``file_path``."""
    partition_value = (
        f"substring_index(substring_index(file_path, '/{column}=', -1), '/', 1)"
    )
    return f"try_cast({partition_value} AS BIGINT)"


def _select_raw_lines(text_df: DataFrame, path_expr: str) -> DataFrame:
    position_exprs = {
        "split_start": "_metadata.file_block_start",
        "serial": "monotonically_increasing_id()",
    }
    return text_df.select(
        *named_columns(file_path=path_expr, raw_line="value", **position_exprs)
    )


def _restore_bom(records_df: DataFrame) -> DataFrame:
    """Prepend the BOM to each file's first record. The input is one mount table, with few enough files to broadcast."""
    first_records_df = (
        records_df.filter("split_start = 0")
        .groupBy("file_path")
        .agg(*named_columns(serial="min(serial)"))
    )
    bom_df = first_records_df.select(
        "serial", *named_columns(mark=f"string({_BYTE_ORDER_MARK})")
    )
    joined_df = records_df.join(F.broadcast(bom_df), "serial", "left")
    return joined_df.withColumn("raw_line", F.concat_ws("", "mark", "raw_line")).drop(
        "mark"
    )
