"""Arrow-based file access for Python tasks, supporting literal paths and reads from any byte offset."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

# Extensions that Spark decompresses when reading text, mapped to the compatible Arrow codec (None if there is none).
COMPRESSIONS = {
    "gz": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "deflate": None,
    "lz4": None,
    "snappy": None,
}

_URI_PATTERN = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class ArrowPath:
    """A file or directory, identified by its fully qualified Hadoop path."""

    def __init__(self, uri: str) -> None:
        scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
        if (fs_and_root := _get_filesystem(scheme, authority)) is None:
            raise OSError(f"Arrow cannot reach the file system of {uri}")
        self._full_name = uri
        self._files = fs_and_root[0]
        self._path = fs_and_root[1].rstrip("/") + path or "/"

    @staticmethod
    def reaches(uri: str) -> bool:
        """Return whether Arrow supports the path's file system and can access it."""
        return _get_filesystem(*_URI_PATTERN.fullmatch(uri).groups("")[:2]) is not None

    @staticmethod
    def can_read(uri: str) -> bool:
        """Return whether Arrow can access the file system and supports the file's compression codec, if any."""
        return COMPRESSIONS.get(
            uri.rpartition(".")[2], "none"
        ) is not None and ArrowPath.reaches(uri)

    @property
    def is_compressed(self) -> bool:
        return self._extension in COMPRESSIONS

    def exists(self) -> bool:
        return self._files.get_file_info(self._path).type != FileType.NotFound

    def size(self) -> int | None:
        """Return the stored file size in bytes, or ``None`` for a directory."""
        return self._files.get_file_info(self._path).size

    def sizes(self) -> dict[str, int | None]:
        """Return the :meth:`size` of each directory entry, keyed by name."""
        return {
            info.base_name: info.size
            for info in self._files.get_file_info(FileSelector(self._path))
        }

    @contextmanager
    def content(self) -> Iterator[pa.NativeFile]:
        """Open a decompressed input stream, seekable only for uncompressed files. Errors include the file path."""
        try:
            with self._files.open_input_file(self._path) as raw_stream:
                if not self.is_compressed:
                    yield raw_stream
                elif codec := COMPRESSIONS[self._extension]:
                    yield pa.CompressedInputStream(raw_stream, codec)
                else:
                    raise OSError("only Spark's own reader can decompress it")
        except OSError as error:
            raise OSError(f"cannot read {self._full_name}: {error}") from error

    def writer(self, append: bool = False) -> pa.NativeFile:
        """Open an output stream, inferring the compression codec from the file extension."""
        open_stream = (
            self._files.open_append_stream if append else self._files.open_output_stream
        )
        return open_stream(self._path, COMPRESSIONS.get(self._extension))

    @property
    def _extension(self) -> str:
        return self._path.rpartition(".")[2]


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[FileSystem, str] | None:
    try:
        fs, root = FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        return (fs, root) if fs.get_file_info(root).type == FileType.Directory else None
    except (OSError, pa.ArrowException):
        return None
