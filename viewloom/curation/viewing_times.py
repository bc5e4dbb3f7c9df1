"""Correction of logged session durations and end times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from viewloom.functions.dates import add_seconds

MINIMUM_WATCH_SECONDS = 30

_END_STATUS_SQL = """
    CASE WHEN computed_end IS NULL THEN 'unknown'
         WHEN end_timestamp IS NULL THEN 'missing'
         WHEN end_timestamp < start_timestamp THEN 'before_start'
         WHEN end_timestamp < computed_end THEN 'early'
         WHEN end_timestamp > computed_end THEN 'late'
         ELSE 'ok' END"""


def repair_viewing_times(
    sessions: DataFrame, min_seconds: int = MINIMUM_WATCH_SECONDS
) -> DataFrame:
    """Clamp watch time to at least ``min_seconds``, derive the end, and validate the logged end."""
    computed_end = add_seconds("start_timestamp", "watch_seconds")
    return (
        sessions.withColumn(
            "watch_seconds", greatest("watch_duration_seconds", lit(min_seconds))
        )
        .withColumn("computed_end", computed_end)
        .selectExpr(
            "session_id",
            "watch_seconds",
            "watch_seconds IS DISTINCT FROM watch_duration_seconds AS was_raised",
            "computed_end",
            f"{_END_STATUS_SQL} AS end_status",
        )
    )
