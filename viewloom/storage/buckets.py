"""Temporary bucketed tables for jobs that repeatedly group a DataFrame by the same key."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from viewloom.session import default_settings, create_scratch_folder
from viewloom.storage.files import generate_unique_name

ROWS_PER_BUCKET = 250_000
MOST_ROWS_PER_BUCKET = 1_000_000

# Without this, a scan that only feeds a checkpoint loses its bucketing, as does the checkpoint.
_BUCKETED_SCAN_CONF = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


@contextmanager
def bucketed(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``df`` bucketed by ``key``, so groupings that include it avoid another shuffle.

    The temporary table is dropped on exit. Each bucket is read by a single task, so ``df`` is
    yielded unchanged if key skew would make a bucket too large.
    """
    spark = df.sparkSession
    num_buckets = max(
        math.ceil(df.count() / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    bucket_sizes_df = df.groupBy(pmod(F.hash(key), lit(num_buckets))).count()
    if not bucket_sizes_df.filter(col("count") > MOST_ROWS_PER_BUCKET).isEmpty():
        yield df
        return
    scratch_dir = create_scratch_folder(spark)
    table_name = generate_unique_name("viewloom_buckets_")
    try:
        writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        writer.saveAsTable(
            table_name, format="parquet", path=(scratch_dir / "rows").absolute_uri()
        )
        with default_settings(spark, _BUCKETED_SCAN_CONF):
            yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        scratch_dir.discard()
