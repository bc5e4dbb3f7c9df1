"""Predefined mart queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from viewloom.marts import sketches
from viewloom.workspace import open_models, get_session_warehouse


def approx_series_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily sketches and use them to estimate distinct viewers per series and period."""
    views = open_models(spark, data_dir).views.filter("series_name IS NOT NULL")
    daily_sketches = sketches.build_daily_sketches(views, "series_name")
    published_sketches = get_session_warehouse(spark).publish(
        "marts", "series_daily_sketches", daily_sketches
    )
    return sketches.estimate_reach_by_period(published_sketches, "series_name")


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active users per device type."""
    daily_sketches = sketches.build_daily_sketches(
        open_models(spark, data_dir).views, "device_type"
    )
    return sketches.estimate_rolling_active_users(daily_sketches, "device_type")


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 watch time for each episode."""
    return sketches.estimate_watch_time_quantiles(open_models(spark, data_dir).views)
