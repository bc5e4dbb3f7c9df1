"""Operators for filtering and comparing feed deliveries by ingestion date."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, lag, lead, row_number, struct


def list_delivery_dates(df: DataFrame) -> list[date]:
    """Return a feed's distinct delivery dates (at most one per day) in ascending order."""
    return sorted(
        row.ingestion_date for row in df.select("ingestion_date").distinct().collect()
    )


def filter_by_delivery_date(df: DataFrame, day: date) -> DataFrame:
    """Return the rows delivered on ``day``."""
    return df.filter(col("ingestion_date") == day)


def filter_as_of(df: DataFrame, as_of: date | None) -> DataFrame:
    """Return the rows delivered on or before ``as_of``, or all rows if it is None."""
    return df if as_of is None else df.filter(col("ingestion_date") <= as_of)


def get_latest_delivery(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the rows of the latest delivery, on or before ``as_of`` if given.

    The date is a scalar subquery that Spark pushes down to the scan to prune older deliveries.
    """
    latest_date = filter_as_of(df, as_of).selectExpr("max(ingestion_date)").scalar()
    return df.filter(col("ingestion_date") == latest_date)


def get_latest_delivery_from_partitions(
    df: DataFrame, partitions: Iterable[date]
) -> DataFrame:
    """Like ``get_latest_delivery``, but use known ``partitions`` to avoid scanning for the date.

    A partition can be empty, for example if all its lines were rejected. Partitions are therefore
    probed for a single row, newest first, and those older than the first match are never read.
    """
    deliveries = (
        filter_by_delivery_date(df, day) for day in sorted(partitions, reverse=True)
    )
    return next(
        (delivery for delivery in deliveries if not delivery.isEmpty()), df.limit(0)
    )


def with_adjacent_deliveries(df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Add the feed's adjacent delivery dates as ``previous_date`` and ``next_date``.

    The date lookup is safe to broadcast because it has at most one row per calendar day.
    """
    window = Window.orderBy("ingestion_date")
    dates_df = feed_df.select("ingestion_date").distinct()
    dates_df = dates_df.withColumn("previous_date", lag("ingestion_date").over(window))
    dates_df = dates_df.withColumn("next_date", lead("ingestion_date").over(window))
    return df.join(broadcast(dates_df), "ingestion_date")


def build_scd2_intervals(
    snapshots_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build a slowly changing dimension (SCD Type 2) from dated snapshots.

    ``snapshots_df`` has one row per key and delivery, so window partition size is bounded by the
    number of deliveries. ``valid_to`` is exclusive, and null for the current version.
    """
    window = Window.partitionBy(key).orderBy("ingestion_date")
    state = struct(*attributes)
    valid_to = lead("ingestion_date").over(window)
    return (
        snapshots_df.withColumn("unchanged", state.eqNullSafe(lag(state).over(window)))
        .filter("NOT unchanged")
        .select(
            key,
            row_number().over(window).cast("long").alias("version_no"),
            *attributes,
            col("ingestion_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
