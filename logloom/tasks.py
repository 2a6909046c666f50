"""Helpers for running library code on the executors, for the few steps that built-in expressions cannot handle."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.sources.filesystem import StoragePath
from logloom.sources.scratch import create_scratch_dir

Batches = Iterable[pa.RecordBatch]
# The columns of one output batch in schema order, each as a list, a NumPy array or an Arrow array.
Columns = Sequence

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        _add_sources(archive, files(__package__), __package__)
    scratch_dir = StoragePath(spark, create_scratch_dir(spark))
    zip_path = scratch_dir / f"{scratch_dir.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))
    _shipped_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the columns it yields to the types in ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # The Python worker is reused, and its next task may need the memory for non-Arrow allocations.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, schema)


def iter_tuples(batches: Batches) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _add_sources(archive: ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
