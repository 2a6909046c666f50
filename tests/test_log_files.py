"""Tests that log files of any name, compression codec and size are read without losing or altering lines."""

import bz2
import gzip
import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from logloom import analyze_logs, read_log_lines
from logloom.jobs.inventory import build_file_inventory
from logloom.sources.arrow_files import ArrowPath
from logloom.sources.filesystem import StoragePath
from logloom.sources.log_files import LogFiles, log_file_sizes
from tests.builders import at, log_line, collect_sorted
from tests.comparison import get_executed_plan

LOG_FILE_NAMES = (
    "a.log",
    "_.access.log",
    "_default.log",
    ".hidden",
    "access-10:00.log",
    "b [a]%20+é.log",
    "_x=1.log",
    "_old/inner.log",
    "10:00/inner.log",
    "deep/er/{c,d}*.log",
    "_Default.log",
    "_7@${user.name}~41#?.log",
)
IGNORED_FILE_NAMES = (
    "_SUCCESS",
    ".gone.log.crc",
    "_temporary/0/part-0",
    "c.log._COPYING_",
    ".logloom-draft-1/part-0",
)


def compress_hadoop_block(codec: str, data: bytes) -> bytes:
    """Compress with Hadoop's LZ4/Snappy block framing: uncompressed length, compressed length, compressed bytes."""
    compressed = pa.compress(data, codec, asbytes=True)
    return len(data).to_bytes(4) + (len(compressed).to_bytes(4) + compressed) * bool(
        data
    )


COMPRESSORS = {
    "log": bytes,
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "zst": lambda data: pa.compress(data, "zstd", asbytes=True),
    "deflate": zlib.compress,
    "lz4": lambda data: compress_hadoop_block("lz4_raw", data),
    "snappy": lambda data: compress_hadoop_block("snappy", data),
}


@pytest.fixture
def folder(tmp_path) -> Path:
    """Create log files with special names, plus non-log marker files. Each file contains its own name."""
    for name in (*LOG_FILE_NAMES, *IGNORED_FILE_NAMES):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(f"{name}\n".encode())
    return tmp_path


def read_raw_lines(spark, paths) -> list[str]:
    return [
        line
        for (line,) in collect_sorted(read_log_lines(spark, paths).select("raw_line"))
    ]


def test_reads_each_log_once_with_exact_name_via_directory_path_or_glob(spark, folder):
    expected = sorted((f"file:{folder}/{name}", name) for name in LOG_FILE_NAMES)
    file_paths = [folder / name for name in LOG_FILE_NAMES]
    for paths in (folder, file_paths, [folder / "*", folder, *file_paths]):
        assert collect_sorted(read_log_lines(spark, paths)) == expected
    assert collect_sorted(log_file_sizes(spark, folder)) == [
        (path, len(name.encode()) + 1) for path, name in expected
    ]


def test_reads_many_special_names_and_compressed_file_without_python_udfs(
    spark, tmp_path
):
    for n in range(1_001):
        (tmp_path / f"_{n}.log").write_text(f"{n}\n")
    (tmp_path / "a.log.deflate").write_bytes(zlib.compress(b"packed\n"))
    lines_df = read_log_lines(spark, tmp_path).select("raw_line")
    assert sorted(row.raw_line for row in lines_df.collect()) == sorted(
        [*map(str, range(1_001)), "packed"]
    )
    assert not re.search("Python|InArrow", get_executed_plan(lines_df))


def test_lists_all_files_in_wide_and_deep_directory_tree(spark, tmp_path):
    names = [
        f"only/day{day}/{'_' * (day % 2)}host/{name}"
        for day in range(40)
        for name in ("a.log", "empty.log")
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("text" * name.endswith("a.log"))
    expected = sorted(
        (f"file:{tmp_path}/{name}", 4 * name.endswith("a.log")) for name in names
    )
    assert collect_sorted(log_file_sizes(spark, tmp_path)) == expected


def test_globs_match_special_names_and_explicit_marker_paths_are_read(spark, folder):
    patterns = [folder / "{_d,access-}*.lo?", folder / "[0-9]*/inner.log"]
    assert read_raw_lines(spark, patterns) == [
        "10:00/inner.log",
        "_default.log",
        "access-10:00.log",
    ]
    assert read_raw_lines(
        spark, [folder / name for name in IGNORED_FILE_NAMES]
    ) == sorted(IGNORED_FILE_NAMES)


def test_leading_bom_is_preserved_and_causes_parse_error(spark, tmp_path):
    lines = [f"\ufeff{log_line()}", log_line(), "\ufeffthird"]
    for name, compress in {
        "a.log": bytes,
        "b.log.gz": gzip.compress,
        "c.log.bz2": bz2.compress,
    }.items():
        (tmp_path / name).write_bytes(compress("\n".join(lines).encode()))
    assert Counter(read_raw_lines(spark, tmp_path)) == Counter(lines * 3)
    report = analyze_logs(spark, tmp_path).first()
    assert (report.totalRequests, report.processingStats.parseErrors) == (3, 6)


def test_large_file_with_special_name_is_split_across_partitions(
    spark, tmp_path, configure
):
    lines = [f"{n}\r é" * (n % 7) for n in range(3_000)]
    (tmp_path / "_big.log").write_bytes("\n".join(lines).encode())
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    rows = (
        read_log_lines(spark, tmp_path)
        .selectExpr("raw_line", "spark_partition_id() AS task")
        .collect()
    )
    assert Counter(row.raw_line for row in rows) == Counter(lines)
    assert len({row.task for row in rows}) > 1


def test_line_numbers_continue_across_splits_and_files_in_name_order(
    spark, tmp_path, configure
):
    lines = ["\ufeff" * (n % 1_000 == 0) + f"{n}\r é" * (n % 7) for n in range(2_000)]
    for file_index, name in enumerate(["A.log", "_b.log", "c.gz", "d.log"]):
        text = "".join(f"{line}\n" for line in lines[500 * file_index :][:500])
        (tmp_path / name).write_bytes(
            COMPRESSORS[name.partition(".")[2]](text.encode())
        )
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    numbered_df = LogFiles.under(spark, tmp_path).numbered_lines()
    assert collect_sorted(numbered_df.select("line_no", "raw_line")) == list(
        enumerate(lines, 1)
    )


@pytest.mark.parametrize("root", ["file:{}", "viewfs://logs/all"])
def test_driver_does_not_open_logs_on_local_or_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch, root
):
    # ViewFs simulates a remote file system that Arrow has no client for.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.logs.link./all", tmp_path.as_uri()
    )
    contents = {"a.log": "plain", "_B [a].log": "awkward", "marked.log": "\ufeffmarked"}
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    monkeypatch.delattr(ArrowPath, "content")
    monkeypatch.delattr(StoragePath, "read_bytes")
    assert read_raw_lines(spark, root.format(tmp_path)) == sorted(contents.values())


def test_all_codecs_preserve_lines_and_sizes_for_bom_and_newline_edge_cases(
    spark, tmp_path
):
    texts = ["", "\n", "a b", "a b\n", "a\nb ", "\ufeff", "\ufeff\n\ufeffb c\r\n"]
    files = {
        f"{'_' * (n % 2)}{n}.{extension}": text
        for n, text in enumerate(texts)
        for extension in COMPRESSORS
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(
            COMPRESSORS[name.partition(".")[2]](text.encode())
        )
    lines_by_file = {
        name: text.removesuffix("\n").split("\n") if text else []
        for name, text in files.items()
    }
    assert read_raw_lines(spark, tmp_path) == sorted(
        line for lines in lines_by_file.values() for line in lines
    )
    inventory_df = build_file_inventory(spark, tmp_path).select(
        "file_name", "text_bytes", "parse_errors"
    )
    assert collect_sorted(inventory_df) == sorted(
        (name, len(text.encode()), len(lines_by_file[name]))
        for name, text in files.items()
    )


def test_inventory_reports_uncompressed_size_and_names_corrupt_file_in_error(
    spark, tmp_path
):
    data = f"{log_line(time=at(9))}\n\n{log_line(time=at(3))}".encode()
    contents = {
        "a.log": data,
        "b.log.gz": gzip.compress(data),
        "c.log.gz": gzip.compress(b""),
        "d.log": b"",
    }
    contents["e.log.gz"] = gzip.compress(b"two\n") + gzip.compress(b"members\n")
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert collect_sorted(build_file_inventory(spark, tmp_path).drop("file_path")) == [
        ("a.log", len(data), 2, 1, at(3), at(9)),
        ("b.log.gz", len(data), 2, 1, at(3), at(9)),
        ("c.log.gz", 0, 0, 0, None, None),
        ("d.log", 0, 0, 0, None, None),
        ("e.log.gz", 12, 0, 2, None, None),
    ]
    # Deliberately corrupted: the gzip file is truncated.
    (tmp_path / "cut.log.gz").write_bytes(gzip.compress(data)[:-20])
    with pytest.raises((PySparkException, Py4JJavaError), match="cut.log.gz"):
        build_file_inventory(spark, tmp_path).collect()
