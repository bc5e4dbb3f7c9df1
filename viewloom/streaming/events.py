"""Cleaning and event-time validation for streaming records."""

from pyspark.sql import Column, DataFrame

from viewloom.functions import ColumnOrName
from viewloom.functions.dates import period_start, utc_date
from viewloom.models.base import clean_rows, cleaned_columns
from viewloom.sources.feeds import MENTIONS, VIEWING_LOGS

# Events dated more than this many days before ingestion, or after it, are treated as clock errors.
MAX_LATENESS_DAYS = 90


def get_valid_sessions(logs_df: DataFrame) -> DataFrame:
    """Return cleaned log rows with a session ID, watch time and a valid ``event_date``."""
    return _filter_by_lateness(clean_rows(VIEWING_LOGS, logs_df), "start_timestamp")


def get_valid_user_sessions(logs_df: DataFrame) -> DataFrame:
    """Return ``get_valid_sessions`` rows with a non-null ``user_id``, including unknown users."""
    return get_valid_sessions(logs_df).filter("user_id IS NOT NULL")


def get_valid_mentions(mentions_df: DataFrame) -> DataFrame:
    """Return cleaned mentions with an ID and a valid ``event_date``."""
    cleaned_df = mentions_df.select(*cleaned_columns(MENTIONS), "ingestion_date")
    return _filter_by_lateness(
        cleaned_df.filter("mention_id IS NOT NULL"), "publication_timestamp"
    )


def get_week_partition(date_col: ColumnOrName) -> Column:
    """Derive the ``week`` partition column used by live tables from a date."""
    return period_start(date_col, "week").alias("week")


def _filter_by_lateness(df: DataFrame, event_time_col: str) -> DataFrame:
    events_df = df.withColumn("event_date", utc_date(event_time_col))
    return events_df.filter(
        f"datediff(ingestion_date, event_date) BETWEEN 0 AND {MAX_LATENESS_DAYS}"
    )
