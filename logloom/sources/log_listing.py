"""List the log files under a set of paths, including hidden files, without opening them.

Spark's own listing skips names that start with ``_`` or ``.``, so it can miss files in a directory.
A file is flagged ``is_plain`` here if Spark's reader would discover and open it given the same paths.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched, chain
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from logloom.functions.sql import named_columns
from logloom.sources.arrow_files import ArrowPath
from logloom.sources.filesystem import (
    RESERVED_PREFIX,
    Locations,
    StoragePath,
    normalize_paths,
)
from logloom.tasks import Batches, Columns, map_partitions, iter_tuples

LISTING_SCHEMA = "file_path STRING, size_bytes BIGINT, is_plain BOOLEAN"
# Maximum number of concurrent file system requests per task.
IO_THREADS = 16

# Metadata and temporary files left by writers. These are skipped unless a path names them explicitly.
_IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(?:started|committed)_\d+|\..*\.crc|\.spark-staging-.*"
    rf"|.*\._COPYING_|{re.escape(RESERVED_PREFIX)}.*"
)
_GLOB_METACHARACTERS = re.compile(r"[*?\[\]{}\\]")
_GLOB_ALTERNATION = re.compile(r"\{([^{}]*)\}")

PathFactory = Callable[[str], ArrowPath | StoragePath]


class _ListingEntry(NamedTuple):
    """A file, or a directory if ``size_bytes`` is ``None``."""

    file_path: str
    size_bytes: int | None
    is_plain: bool


def resolve_paths(spark: SparkSession, paths: Locations) -> list[str]:
    """Resolve paths and globs to distinct, fully qualified paths. An existing path is never treated as a glob."""
    roots: dict[str, None] = {}
    for path in normalize_paths(paths):
        literal_path = StoragePath(spark, path)
        matches = (
            [str(literal_path)]
            if literal_path.exists()
            else _expand_glob(
                str(literal_path), _get_path_factory(spark, [str(literal_path)])
            )
        )
        if not matches:
            raise AnalysisException(
                f"[PATH_NOT_FOUND] Path does not exist: {literal_path}."
            )
        roots.update(dict.fromkeys(matches))
    return list(roots)


def is_literal_path(root: str) -> bool:
    """Return whether Spark's reader resolves a fully qualified path to exactly that file or directory."""
    path = root.partition(":")[2]
    is_hidden = path.rpartition("/")[2].startswith(("_", ".")) or path.endswith(
        "._COPYING_"
    )
    return not (
        is_hidden
        or _GLOB_METACHARACTERS.search(path)
        or ":" in re.sub("^//[^/]*", "", path)
    )


def list_log_files(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Return one ``(file_path, size_bytes, is_plain)`` row per file at or under ``roots``, including empty files.

    One task per root expands directories until there are enough to distribute, then all executors walk them.
    Python tasks have no Hadoop client, so file systems that Arrow cannot access are listed with the
    driver's client instead.
    """
    path_factory = _get_path_factory(spark, roots)
    num_partitions = spark.sparkContext.defaultParallelism
    entries = [
        _ListingEntry(root, path_factory(root).size(), is_literal_path(root))
        for root in roots
    ]
    if path_factory is ArrowPath:
        top_entries_df = map_partitions(
            _entries_to_df(spark, entries),
            partial(_list_partition_files, enough_folders=8 * num_partitions),
            LISTING_SCHEMA,
        )
        files_df = map_partitions(
            top_entries_df.repartition(num_partitions, "file_path"),
            _list_partition_files,
            LISTING_SCHEMA,
        )
    else:
        files_df = _entries_to_df(spark, _walk_breadth_first(entries, path_factory))
    by_path = files_df.repartition(num_partitions, "file_path").groupBy("file_path")
    return by_path.agg(
        *named_columns(size_bytes="max(size_bytes)", is_plain="every(is_plain)")
    )


def iter_file_paths(files_df: DataFrame) -> Iterator[str]:
    """Iterate over a listing's paths one partition at a time, for readers that need explicit file paths."""
    return (
        row.file_path
        for row in files_df.select("file_path").toLocalIterator(prefetchPartitions=True)
    )


def _get_path_factory(spark: SparkSession, paths: list[str]) -> PathFactory:
    return (
        ArrowPath if all(map(ArrowPath.reaches, paths)) else partial(StoragePath, spark)
    )


def _expand_glob(pattern: str, path_factory: PathFactory) -> list[str]:
    """Expand a glob with ``*``, ``?``, ``[a-z]`` and ``{a,b}``, one path component at a time."""
    if not _GLOB_METACHARACTERS.search(pattern):
        return [pattern] if path_factory(pattern).exists() else []
    if alternation := _GLOB_ALTERNATION.search(pattern):
        prefix = pattern[: alternation.start()]
        suffix = pattern[alternation.end() :]
        return [
            path
            for option in alternation[1].split(",")
            for path in _expand_glob(prefix + option + suffix, path_factory)
        ]
    parent, _, name_pattern = pattern.rpartition("/")
    return [
        f"{directory}/{name}"
        for directory in _expand_glob(parent, path_factory)
        if path_factory(directory).size() is None
        for name in path_factory(directory).sizes()
        if fnmatchcase(name, name_pattern.replace("[^", "[!"))
        and not _IGNORED_FILE_PATTERN.fullmatch(name)
    ]


def _walk_breadth_first(
    entries: Iterable[_ListingEntry],
    path_factory: PathFactory,
    enough_folders: float = inf,
) -> Iterator[_ListingEntry]:
    """Yield files breadth-first. Once a level has at least ``enough_folders`` directories, yield those unexpanded."""

    def list_children(directory: _ListingEntry) -> list[_ListingEntry]:
        return [
            _ListingEntry(
                f"{directory.file_path}/{name}",
                size,
                directory.is_plain and name[0] not in "_." and ":" not in name,
            )
            for name, size in path_factory(directory.file_path).sizes().items()
            if not _IGNORED_FILE_PATTERN.fullmatch(name)
        ]

    with ThreadPoolExecutor(IO_THREADS) as pool:
        while True:
            directories = []
            for entry in entries:
                if entry.size_bytes is None:
                    directories.append(entry)
                else:
                    yield entry
            if not 0 < len(directories) < enough_folders:
                yield from directories
                return
            entries = chain.from_iterable(pool.map(list_children, directories))


def _list_partition_files(
    batches: Batches, enough_folders: float = inf
) -> Iterator[Columns]:
    for entries in batched(
        _walk_breadth_first(
            map(_ListingEntry._make, iter_tuples(batches)), ArrowPath, enough_folders
        ),
        10_000,
    ):
        yield list(zip(*entries, strict=True))


def _entries_to_df(spark: SparkSession, entries: Iterable[_ListingEntry]) -> DataFrame:
    schema = pa.schema(
        zip(_ListingEntry._fields, (pa.string(), pa.int64(), pa.bool_()), strict=True)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([entry._asdict() for entry in entries], schema)
    )
