"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_count,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from viewloom.session import default_settings, through_files

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_SHUFFLE_PARTITIONS = 100_000

# A step's shuffle files are never read again once its result is written to shared storage.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def to_utf8_bytes(column: str) -> Column:
    """Encode a column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def word_count(column: str) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return coalesce(regexp_count(column, lit(WORD_PATTERN)), lit(0)).cast("long")


def document_key() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even with null or duplicate ids."""
    return {
        "doc_id": col("doc_id").cast("long"),
        "text_hash": xxhash64(to_utf8_bytes("text")),
    }


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_results(rows: DataFrame, results: DataFrame, **keys: Column) -> DataFrame:
    """Left-join ``results`` to ``rows`` on null-safe keys; ``rows`` may have any other columns.

    Each keyword maps a join key in ``results`` to an expression over ``rows``. Non-key columns of
    ``results`` replace columns of the same name. As in ``lookup_join``, the join keeps its own
    shuffle so that Spark can split skewed keys.
    """
    join_key = unique_column_name("join_key", rows, results)
    value_cols = [name for name in results.columns if name not in keys]
    left = rows.withColumn(
        join_key, struct(*(expr.alias(name) for name, expr in keys.items()))
    )
    right = results.select(struct(*keys).alias(join_key), *value_cols)
    return left.drop(*value_cols).join(right, join_key, "left").drop(join_key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each write deletes its shuffle files on completion."""
    return default_settings(spark, _SHUFFLE_CLEANUP_CONF)


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage and clean up the resulting shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        return through_files(rows)


def materialise_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``rows`` using ``stored`` and return the result with its row count."""
    observation = Observation()
    rows = stored(rows.observe(observation, count("*").alias("rows")))
    return rows, observation.get.get("rows", 0)


def partition_count(rows: DataFrame, amount: float, partition_size: int) -> int:
    """Return the partition count needed for ``amount``, at least ``spark.sql.shuffle.partitions``."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(amount / partition_size))


def task_count(rows: DataFrame, parts: int) -> int:
    """Return ``parts`` capped at the shuffle limit, above which tasks handle several partitions."""
    return min(parts, partition_count(rows, MAX_SHUFFLE_PARTITIONS, 1))


def prefix_sums(
    rows: DataFrame, order: Sequence[str], amount: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount``, and ``total``, its overall sum.

    Both are computed per group of the ``within`` columns. Rows are range-partitioned, so a large
    group can span multiple tasks. Each partition computes local sums and contributes only its
    subtotals to the cross-partition sums. The partitioned rows are materialised because both steps
    must see the same partition boundaries.
    """
    partitioned = rows.repartitionByRange(*within, *order)
    partitioned = stored(
        partitioned.withColumns({"range": spark_partition_id(), "amount": amount})
    )
    keys = [*within, "range"]
    group_window = Window.partitionBy(*within)
    preceding = (Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*keys)
        .agg(F.sum("amount").alias("subtotal"))
        .select(
            *keys,
            F.sum("subtotal")
            .over(group_window.orderBy("range").rowsBetween(*preceding))
            .alias("before"),
            F.sum("subtotal").over(group_window).alias("total"),
        )
    )
    local_sum = F.sum("amount").over(
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(*preceding)
    )
    with_local_sums = partitioned.repartitionById(
        partition_count(rows, 0, 1), "range"
    ).withColumn("amount", local_sum)
    joined = left_join_results(
        with_local_sums, offsets, **{name: col(name) for name in keys}
    )
    prefix_sum = zeroifnull("before") + zeroifnull("amount")
    return joined.withColumn("before", prefix_sum).drop("range", "amount")
