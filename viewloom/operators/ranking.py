"""Top-N and deduplication operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, xxhash64

from viewloom.functions import ColumnOrName
from viewloom.session import through_files

MOST_BROADCAST_KEYS = 4_000_000


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1 in ``rank_col``.

    ``order`` holds SQL sort expressions, such as ``"hours DESC"``. Spark applies the limit in every
    map task, so each group shuffles at most ``count`` rows per task regardless of its size.
    """
    return _rank_and_limit(rows, keys, order, count, rank_col).withColumn(
        rank_col, expr(f"bigint({rank_col})")
    )


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key. Deterministic if ``order`` has no ties between distinct rows."""
    return _rank_and_limit(rows, keys, order, 1, "_position").drop("_position")


def keep_first_of_repeats(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``keep_first``, for wide, cheap-to-rescan rows with few duplicate keys.

    Key hashes are counted eagerly, and rows with a unique hash skip the shuffle. The rest are
    deduplicated on their actual keys, so hash collisions do not affect the result. Falls back to
    ``keep_first`` on all rows if there are too many duplicate hashes to broadcast.
    """
    hashed_df = rows.withColumn("_hash", xxhash64(*keys))
    hash_counts_df = hashed_df.groupBy("_hash").count()
    duplicate_hashes_df = through_files(
        hash_counts_df.filter("count > 1").select("_hash")
    )
    if duplicate_hashes_df.count() > MOST_BROADCAST_KEYS:
        return keep_first(rows, keys, order)
    unique_df, duplicates_df = (
        hashed_df.join(broadcast(duplicate_hashes_df), "_hash", how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(keep_first(duplicates_df, keys, order))


def top_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows, numbered from 1. Only those rows go to a single partition."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return (
        rows.orderBy(*order).limit(count).withColumn(rank_col, row_number.cast("long"))
    )


def _rank_and_limit(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int,
    rank_col: str,
) -> DataFrame:
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    ranked_df = rows.selectExpr("*", f"row_number() OVER ({window_sql}) AS {rank_col}")
    return ranked_df.filter(f"{rank_col} <= {count}")
