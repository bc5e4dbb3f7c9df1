"""Skew-tolerant lag and running totals per key.

A window sends all rows of a key to one task. That works for a typical viewer, but not for a heavy
key such as a guest account shared by thousands. Heavy keys are therefore range-partitioned into
slices along the sort order. Each slice is windowed independently, and a summary with one row per
slice carries state across slice boundaries. Other keys use a regular window. Both paths give the
same result.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from viewloom.functions import ColumnOrName
from viewloom.session import materialise

SLICE_ROWS_SETTING = "spark.viewloom.sliceRows"
DEFAULT_SLICE_ROWS = 200_000

# A key outside the top 10,000 has less than 1/10,000 of the rows and does not need slicing.
MAX_HEAVY_KEYS = 10_000
MAX_SLICES = 50_000


class Ordering:
    """Window operations over each key's rows, in ascending order."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self._window = Window.partitionBy(*keys).orderBy(*order)

    def with_previous(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the previous row's ``value``, or null for a key's first row."""
        return df.withColumn(output_col, lag(value).over(self._window))

    def with_running_total(
        self, df: DataFrame, output_col: str, amount: ColumnOrName
    ) -> DataFrame:
        """Add the cumulative sum of the non-null ``amount``, including the current row."""
        cumulative_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(output_col, F.sum(amount).over(cumulative_window))


class _SlicedOrdering(Ordering):
    """Window operations over sliced rows, where ``_slice`` increases with the sort order."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        super().__init__(["_slice", *keys], order)
        self._keys = keys
        self._order = order
        self._slices = Window.partitionBy(*keys).orderBy("_slice")

    def with_previous(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        last_value = max_by(value, struct(*self._order))
        df = self._with_carry(df, last_value, lag("_summary").over(self._slices))
        is_slice_start = row_number().over(self._window) == 1
        previous_value = when(is_slice_start, col("_carry")).otherwise(
            lag(value).over(self._window)
        )
        return df.withColumn(output_col, previous_value).drop("_carry")

    def with_running_total(
        self, df: DataFrame, output_col: str, amount: ColumnOrName
    ) -> DataFrame:
        preceding_slices = self._slices.rowsBetween(Window.unboundedPreceding, -1)
        df = self._with_carry(
            df, F.sum(amount), F.sum("_summary").over(preceding_slices)
        )
        df = super().with_running_total(df, output_col, amount)
        return df.withColumn(
            output_col, col(output_col) + coalesce("_carry", lit(0))
        ).drop("_carry")

    def _with_carry(self, df: DataFrame, summary: Column, carry: Column) -> DataFrame:
        """Add ``_carry``, the state carried over from the key's preceding slices.

        The broadcast has at most ``MAX_SLICES + MAX_HEAVY_KEYS`` rows.
        """
        slice_key = struct("_slice", *self._keys).alias("_piece")
        summary_df = df.groupBy("_slice", *self._keys).agg(summary.alias("_summary"))
        carry_df = summary_df.select(slice_key, carry.alias("_carry"))
        return (
            df.select("*", slice_key).join(broadcast(carry_df), "_piece").drop("_piece")
        )


def apply_ordered_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply ``transform``, a chain of ``Ordering`` operations, to the rows of every key.

    ``transform`` must keep all columns until its last step. Rows that tie in ``order`` stay in one
    slice, so ``order`` should end with a unique tiebreaker column.
    """
    df = materialise(df)
    rows_per_slice = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    key_hash = xxhash64(*keys)
    key_counts_df = df.groupBy(key_hash).count().filter(col("count") > rows_per_slice)
    heavy_key_counts = dict(
        key_counts_df.orderBy(desc("count")).limit(MAX_HEAVY_KEYS).collect()
    )
    if not heavy_key_counts:
        return transform(df, Ordering(keys, order))

    is_heavy = key_hash.isin(list(heavy_key_counts))
    num_slices = min(
        math.ceil(sum(heavy_key_counts.values()) / rows_per_slice), MAX_SLICES
    )
    sliced_df = df.filter(is_heavy).repartitionByRange(num_slices, *keys, *order)
    sliced_df = materialise(sliced_df.withColumn("_slice", spark_partition_id()))
    return transform(df.filter(~is_heavy), Ordering(keys, order)).unionByName(
        transform(sliced_df, _SlicedOrdering(keys, order)).drop("_slice")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    value: ColumnOrName,
) -> DataFrame:
    """Add ``lag(value)`` per key as ``output_col``."""
    return apply_ordered_by_key(
        df,
        keys,
        order,
        lambda subset_df, ordering: ordering.with_previous(
            subset_df, output_col, value
        ),
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    amount: ColumnOrName,
) -> DataFrame:
    """Add a cumulative sum per key, or over the whole table if ``keys`` is empty."""
    if not keys:
        single_key_df = df.withColumn("_whole", lit(0))
        return with_running_total(
            single_key_df, ["_whole"], order, output_col, amount
        ).drop("_whole")
    return apply_ordered_by_key(
        df,
        keys,
        order,
        lambda subset_df, ordering: ordering.with_running_total(
            subset_df, output_col, amount
        ),
    )


def summarise_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    remember: Sequence[str],
    continues: Column,
    aggregates: Sequence[Column],
    condense: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``aggregates`` for each run of consecutive rows per key (gaps and islands).

    ``continues`` is true when a row extends the previous row's run; null starts a new run. It can
    reference the previous row's ``remember`` columns as ``previous.<name>``. ``condense``, if
    given, takes the rows and the columns that identify a run, and returns the rows to aggregate.
    """

    def aggregate_runs(subset_df: DataFrame, ordering: Ordering) -> DataFrame:
        subset_df = ordering.with_previous(subset_df, "previous", struct(*remember))
        subset_df = ordering.with_running_total(
            subset_df, "_run", when(continues, 0).otherwise(1)
        )
        if condense:
            subset_df = condense(subset_df, [*keys, "_run"])
        return subset_df.groupBy(*keys, "_run").agg(*aggregates).drop("_run")

    return apply_ordered_by_key(df, keys, order, aggregate_runs)
