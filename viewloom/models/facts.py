"""The fact table of viewing sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from viewloom.functions import ColumnOrName, column
from viewloom.functions.dates import date_key, utc_date
from viewloom.functions.keys import surrogate_key
from viewloom.functions.numbers import rounded_quotient
from viewloom.models.dimensions import CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY
from viewloom.operators.joins import lookup_join
from viewloom.session import through_files

HAS_DEVICE_CONDITION = "device_type IS NOT NULL AND os IS NOT NULL"


def in_calendar(day: ColumnOrName) -> Column:
    """Return whether ``day`` is within the date dimension's range."""
    return column(day).between(CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY)


def filter_countable_views(enriched_df: DataFrame) -> DataFrame:
    """Filter to sessions eligible for the fact table. Reports count each as one view."""
    date_range_sql = f"DATE '{CALENDAR_FIRST_DAY}' AND DATE '{CALENDAR_LAST_DAY}'"
    return enriched_df.filter(
        f"{HAS_DEVICE_CONDITION} AND viewing_date BETWEEN {date_range_sql}"
    )


def find_duplicate_series_keys(series_df: DataFrame) -> DataFrame:
    """Return each duplicated ``series_sk`` with its row ``count``.

    The result is materialised so that joins are planned from its actual size. An estimate based on
    the full catalogue would be too large to broadcast, forcing a shuffle of every session.
    """
    return through_files(
        series_df.groupBy("series_sk").count().filter("count > 1").hint("rebalance")
    )


def fct_viewings(enriched_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Build the fact table, with one row per view and ``series_df`` row matching on ``series_sk``.

    Foreign keys are derived from the view's own columns to avoid shuffling the largest table for
    five dimension joins. Only the few duplicate series keys are looked up: their views fan out as
    they would in a join to the dimension, so the uniqueness test reports them.
    """
    views_df = lookup_join(
        filter_countable_views(enriched_df),
        find_duplicate_series_keys(series_df),
        "series_sk",
        "left",
    )
    return views_df.withColumn(
        "listing", expr("explode(sequence(1, coalesce(count, 1)))")
    ).select(
        surrogate_key("session_id").alias("viewing_sk"),
        surrogate_key("user_id").alias("user_fk"),
        surrogate_key("content_id").alias("content_fk"),
        col("series_sk").alias("series_fk"),
        date_key("viewing_date").alias("date_fk"),
        surrogate_key("device_type", "os").alias("device_fk"),
        "view_duration_minutes",
        "completion_rate",
        "is_completed_view",
        "start_timestamp",
        "end_timestamp",
    )


def fct_viewings_rounded(sessions_df: DataFrame) -> DataFrame:
    """Build one fact row per session in ``viewing_enriched_keep_orphans``, with rounded metrics."""
    episode_seconds = col("content_duration_minutes").cast("decimal(19, 0)") * 60
    return sessions_df.select(
        surrogate_key("session_id", "user_id").alias("viewing_sk"),
        "session_id",
        surrogate_key("user_id").alias("user_fk"),
        surrogate_key("content_id").alias("content_fk"),
        date_key(utc_date("start_timestamp")).alias("date_fk"),
        surrogate_key("device_type", "os").alias("device_fk"),
        rounded_quotient("watch_duration_seconds", lit(60), 2).alias(
            "view_duration_minutes"
        ),
        rounded_quotient("watch_duration_seconds", episode_seconds, 3).alias(
            "completion_rate"
        ),
        "is_completed_view",
    )
