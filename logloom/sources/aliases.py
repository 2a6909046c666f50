"""Path aliases that let Spark's built-in readers load files regardless of their names.

The built-in readers skip names starting with ``_`` or ``.``, treat brackets as glob patterns and fail on
colons. A Hadoop ViewFS mount table, passed as per-reader options, maps a safe alias to each real file.
No files are renamed or copied, and this works on any Hadoop-compatible file system.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote

_VIEWFS_ROOT = "viewfs://logloom"
# A mount table is reinitialized whenever one of its files is opened, so many small tables are faster than a large one.
_MAX_FILES_PER_MOUNT_TABLE = 256
_HADOOP_CONF = {
    # Each reader has its own mount table, and cached ViewFS instances would outlive their reader.
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
    # The default local file system cannot build the checksum file path for a name containing a colon.
    "fs.rawfile.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


class MountTable(NamedTuple):
    """ViewFS aliases for a batch of files, and the Hadoop configuration needed to read them."""

    aliases: list[str]
    settings: dict[str, str]


def build_mount_tables(paths: Iterable[str]) -> Iterator[MountTable]:
    """Assign an alias to each fully qualified path, yielding one mount table per batch of paths."""
    for batch in batched(paths, _MAX_FILES_PER_MOUNT_TABLE):
        links = {
            _build_mount_point(index, path): _mount_target_uri(path)
            for index, path in enumerate(batch)
        }
        mount_conf = {
            f"fs.viewfs.mounttable.logloom.link.{mount_point}": target
            for mount_point, target in links.items()
        }
        yield MountTable(
            [_VIEWFS_ROOT + mount_point for mount_point in links],
            _HADOOP_CONF | mount_conf,
        )


def original_path_expr(alias: str) -> str:
    """Return a SQL expression that decodes an alias to its original fully qualified path."""
    escaped = (
        f"regexp_replace(substr({alias}, {len(_VIEWFS_ROOT) + 2}), '/[0-9]+@', '/')"
    )
    return f"url_decode(replace({escaped}, '~', '%'))"


def _mount_target_uri(path: str) -> str:
    return quote(re.sub("^file:", "rawfile:", path), safe="/:@")


def _build_mount_point(index: int, path: str) -> str:
    """Escape a path, keeping it readable in error messages and preserving the extension for codec detection.

    Uppercase letters are also escaped because Spark lowercases option keys.
    """
    escaped = re.sub(
        rb"[^a-z0-9/._-]|/(?=/)", lambda match: b"~%02x" % match[0][0], path.encode()
    )
    parent_dir, _, file_name = escaped.decode().rpartition("/")
    return f"/{parent_dir}/{index}@{file_name}"
