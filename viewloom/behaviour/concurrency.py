"""Peak concurrent views per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, unix_micros

from viewloom.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    add_seconds,
    midnight,
)

# Upper bound on the distinct timestamps in a time bucket, regardless of view volume.
_SLICE_MICROS = 10 * MICROS_PER_SECOND


def peak_concurrency(views: DataFrame) -> DataFrame:
    """Return peak concurrency and the time it was first reached, for each day a view starts.

    Uses a sweep-line algorithm over start (+1) and end (-1) events, in three stages so that no
    task processes the whole timeline: find the peak of each ten-second bucket, roll the buckets up
    to one row per day, then add the views carried over from earlier days.
    """
    deltas = [
        # Add an event at midnight, since views carried over from the previous day may be the peak.
        (midnight("viewing_date"), 0),
        (col("start_timestamp"), 1),
        (add_seconds("start_timestamp", "watch_duration_seconds"), -1),
    ]
    events = [
        struct(unix_micros(ts).alias("at"), lit(delta).alias("step"))
        for ts, delta in deltas
    ]
    net_changes = (
        views.filter("watch_duration_seconds > 0")
        .select(inline(array(*events)))
        .filter("at IS NOT NULL")
        .groupBy("at")
        .agg(expr("sum(step) AS net"), expr("count_if(step = 1) AS started"))
        .withColumn("peak", col("net"))
    )
    daily_peaks = _roll_up_intervals(
        _roll_up_intervals(net_changes, _SLICE_MICROS), MICROS_PER_DAY
    )
    return (
        _with_concurrency_level(daily_peaks, Window.orderBy("at"))
        .filter("started > 0")
        .selectExpr(
            "date_from_unix_date(int(span)) AS viewing_date",
            "started AS views_started",
            "level AS peak_views",
            "timestamp_micros(at) AS peak_at",
        )
    )


def _roll_up_intervals(parts: DataFrame, bucket_micros: int) -> DataFrame:
    """Aggregate time intervals into buckets of ``bucket_micros``.

    Each input and output row has a ``net`` change, a ``peak`` relative to the concurrency at the
    start of its interval, and the time of that peak in ``at``.
    """
    parts = parts.withColumn("span", expr(f"at div {bucket_micros}"))
    return (
        _with_concurrency_level(parts, Window.partitionBy("span").orderBy("at"))
        .withColumn("best", F.max("level").over(Window.partitionBy("span")))
        .groupBy("span")
        .agg(
            expr("min(at) FILTER (WHERE level = best) AS at"),
            expr("max(level) AS peak"),
            expr("sum(net) AS net"),
            expr("sum(started) AS started"),
        )
    )


def _with_concurrency_level(parts: DataFrame, ordered_window) -> DataFrame:
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return parts.withColumn(
        "level", F.sum("net").over(running_window) + expr("peak - net")
    )
