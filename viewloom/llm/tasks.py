"""Helpers for running Python on executors over Arrow batches or size-bounded partitions."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from viewloom.llm.frames import task_count
from viewloom.session import create_scratch_folder
from viewloom.storage.files import generate_unique_name

_MIN_SPLIT_BYTES = 4 << 20
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = (
            create_scratch_folder(spark) / f"{generate_unique_name('viewloom-')}.zip"
        )
        zip_path.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.absolute_uri())
        _shipped_contexts.add(spark.sparkContext)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is too small for Spark to split across all cores on its own."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(parallelism)
        if estimated_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a scalar function as an Arrow UDF that applies it to each row of a batch."""
    ship_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the non-empty Arrow batches of ``df``."""
    ship_library(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from func(batch)

    return df.mapInArrow(apply, schema)


def map_partitions_by_key(
    df: DataFrame,
    key: Column,
    parts: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Split ``df`` into ``parts`` partitions by an integer ``key`` and apply ``func`` to each.

    Each partition is loaded into memory, so the caller must bound the number of rows per key.
    """
    ship_library(df.sparkSession)
    keyed_df = df.withColumn("part", pmod(key, lit(parts)).cast("int"))
    grouped = keyed_df.repartitionById(task_count(df, parts), "part").groupBy("part")
    return grouped.applyInArrow(lambda table: func(table), schema)


def chunks(
    items: Iterable, size_of: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch ``items`` into lists, yielding each once its total size reaches ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
