"""Spark configuration required by the jobs, and SparkSession utilities."""

import json
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from viewloom.storage.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ADAPTIVE_BROADCAST_THRESHOLD = "64m"

# AQE plans joins from runtime statistics: it broadcasts a small side, uses a shuffled hash join
# to avoid sorting when one side has small partitions, and splits skewed partitions across tasks.
# Files hold mostly hexadecimal ids, which Zstandard halves in size and Snappy barely compresses.
# Partitions are sized by compressed bytes, which expand about 20x in memory during aggregation.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Smaller tasks balance the load across a few cores, and listing local files is faster on the
# driver than in a Spark job.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}

# Above 2,000 partitions Spark averages shuffle block sizes, which hides skew, unless it is
# configured to record accurate sizes for skewed blocks.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_materialised_dfs: WeakSet[DataFrame] = WeakSet()


def start_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("viewloom")
    if master:
        builder = builder.master(master)
    return apply_runtime_settings(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings without overriding any already set on the session."""
    settings = dict(RUNTIME_SETTINGS)
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        settings["spark.sql.adaptive.autoBroadcastJoinThreshold"] = (
            ADAPTIVE_BROADCAST_THRESHOLD
        )
    if _is_single_machine(spark):
        settings |= SINGLE_MACHINE_SETTINGS
        settings["spark.sql.shuffle.partitions"] = str(
            2 * spark.sparkContext.defaultParallelism
        )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not _is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewloom-"))
    return sc.getCheckpointDir()


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, so it is computed once and survives executor loss."""
    if rows in _materialised_dfs:
        return rows
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    checkpointed_df = rows.checkpoint()
    _materialised_dfs.add(checkpointed_df)
    return checkpointed_df


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a scratch folder in shared storage that is kept until the application exits."""
    return Location(spark, get_shared_folder(spark)).scratch("viewloom-scratch-")


def through_files(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet, enabling accurate size statistics and column pruning.

    A checkpoint from ``materialise`` inherits its plan's size estimate. In iterative self-joins,
    the estimate's digit count multiplies each iteration, until planning is slower than execution.
    """
    return _round_trip_parquet(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def temporary_files(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``through_files``, but delete the files on context exit. Use in long-running jobs."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _round_trip_parquet(rows, folder)
    finally:
        folder.discard()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_in_parallel(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run independent Spark jobs concurrently to improve cluster utilisation."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the plan, to avoid starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _round_trip_parquet(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet((folder / "rows").uri)
    return rows.sparkSession.read.schema(rows.schema).parquet((folder / "rows").uri)


def _is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
