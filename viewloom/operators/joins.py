"""Join and union operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
)

MOST_BROADCAST_BYTES = 128 * 2**20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Join a large ``df`` to a keyed ``lookup_df``, tolerating heavily skewed join keys.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise it shuffles both sides and
    splits skewed partitions across tasks, but only when both sides come directly from the join's
    own shuffle. A table that was just deduplicated or aggregated is already partitioned by its key
    and would skip that shuffle, disabling skew join optimisation. Adding the key's hash to the
    join keys forces the shuffle, at the cost of shuffling the smaller side again.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = expr(f"xxhash64({', '.join(join_keys)})")
    df = df.withColumn("_route", key_hash)
    lookup_df = lookup_df.withColumn("_route", key_hash)
    return df.join(lookup_df, ["_route", *join_keys], how).drop("_route")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised ``df`` if it is at most ``MOST_BROADCAST_BYTES``.

    Adaptive query execution only learns the size after it has started shuffling the other side of
    the join. If the session has an explicit broadcast threshold, no hint is added.
    """
    if (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
        is not None
    ):
        return df
    byte_lengths = [
        coalesce(octet_length(col(col_name).cast("string")), lit(0))
        for col_name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    (size_bytes,) = df.select(
        F.sum(sum(byte_lengths, lit(8 * (len(df.columns) + 1))))
    ).first()
    return broadcast(df) if (size_bytes or 0) <= MOST_BROADCAST_BYTES else df


def distinct_anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return a deduplicated ``null_safe_anti_join`` for large inputs, shuffling each side once."""
    flagged_right_df = right_df.select(*left_df.columns, lit(True))
    union_df = left_df.withColumn("_known", lit(False)).union(flagged_right_df)
    distinct_df = union_df.groupBy(*left_df.columns).agg(
        F.max("_known").alias("_known")
    )
    return distinct_df.filter("NOT _known").drop("_known")


def null_safe_anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Anti join ``left_df`` to ``right_df`` on all left columns, treating nulls as equal.

    An anti join can only broadcast its right side, so ``right_df`` is first reduced with a semi
    join. When ``left_df`` is small, ``right_df`` is scanned but not shuffled.
    """
    row_struct = struct(*left_df.columns).alias("row")
    left_structs_df = left_df.select(row_struct)
    matched_df = right_df.select(row_struct).join(left_structs_df, "row", "left_semi")
    return left_structs_df.join(matched_df, "row", "left_anti").select("row.*")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)
