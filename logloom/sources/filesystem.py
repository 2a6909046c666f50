"""Basic file operations on any file system configured for Spark (local, HDFS, object stores)."""

from collections.abc import Sequence
from os import PathLike, fspath
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

Location = str | PathLike[str]
Locations = Location | Sequence[Location]

# Prefix for staging directories and backups stored next to the output. Readers ignore these paths.
RESERVED_PREFIX = ".logloom-"


def normalize_paths(paths: Locations) -> list[str]:
    """Convert one or more paths to a list of strings."""
    if isinstance(paths, str | PathLike):
        return [fspath(paths)]
    if not paths:
        raise ValueError("at least one path is needed")
    return [fspath(path) for path in paths]


class StoragePath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: Location) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(fspath(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "StoragePath":
        return StoragePath(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int | None:
        """Return the stored file size in bytes, or ``None`` for a directory."""
        return _size(self._files.getFileStatus(self._path))

    def sizes(self) -> dict[str, int | None]:
        """Map the name of each directory entry to its :meth:`size`."""
        return {
            status.getPath().getName(): _size(status)
            for status in self._files.listStatus(self._path)
        }

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files in the directory, recursively."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite the file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def publish_text(self, text: str) -> None:
        """Create the file atomically. It must not already exist."""
        staging_file = StoragePath(self._spark, f"{self}.{uuid4().hex}.draft")
        staging_file.write_text(text)
        staging_file.move_to(self)

    def replace_text(self, text: str) -> None:
        """Overwrite the file atomically, so readers never see a partial write."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        with OwnFolder(
            self._spark, str(self.parent), f"{RESERVED_PREFIX}draft-"
        ) as staging_dir:
            staging_file = staging_dir / "text"
            staging_file.write_text(text)
            file_context.rename(staging_file._path, self._path, rename_options)

    def move_to(self, target: "StoragePath") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)


class OwnFolder(StoragePath):
    """A new, uniquely named directory. The library can only delete directories created this way.

    When used as a context manager, the directory is deleted on exit if it still exists.
    """

    def __init__(self, spark: SparkSession, parent: Location, prefix: str = "") -> None:
        super().__init__(spark, f"{fspath(parent)}/{prefix}{uuid4().hex}")

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._files.deleteOnExit(self._path)


def _size(status: JavaObject) -> int | None:
    return None if status.isDirectory() else status.getLen()
