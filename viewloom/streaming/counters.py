"""Exact, monotonically increasing distinct counts backed by watermarked streaming state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from viewloom.functions.dates import hour_start, utc_date
from viewloom.session import materialise
from viewloom.storage.tables import Table
from viewloom.streaming.events import (
    MAX_LATENESS_DAYS,
    get_valid_user_sessions,
    get_week_partition,
)
from viewloom.streaming.runner import start

HOURLY_AUDIENCE_SCHEMA = (
    "hour_start timestamp, device_type string, week date, sessions long, viewers long"
)


def hourly_audience(
    logs_df: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct session and viewer counts per hour and device, partitioned by ``week``.

    Invalid event times are filtered out first so they cannot advance the watermark. The watermark
    delay slightly exceeds the maximum lateness, so no valid row is dropped as late, provided that
    deliveries arrive in chronological order.
    """
    group_cols = ["hour_start", "device_type"]
    ids_df = (
        get_valid_user_sessions(logs_df)
        .withColumn("hour_start", hour_start("start_timestamp"))
        .withWatermark("hour_start", f"{MAX_LATENESS_DAYS + 1} days")
        .selectExpr(
            *group_cols,
            "stack(2, true, session_id, false, user_id) AS (is_session, id)",
        )
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = materialise(
            batch_df.groupBy(
                *group_cols, get_week_partition(utc_date("hour_start"))
            ).agg(
                expr("count_if(is_session) AS sessions"),
                expr("count_if(NOT is_session) AS viewers"),
            )
        )
        weeks = table.partitions_in(counts_df)
        grouped = table.read(weeks).unionByName(counts_df).groupBy(*group_cols, "week")
        totals_df = grouped.agg(
            F.sum("sessions").alias("sessions"), F.sum("viewers").alias("viewers")
        )
        table.replace_partitions(totals_df, weeks, batch=batch_id)

    table.create_if_absent(HOURLY_AUDIENCE_SCHEMA)
    return start(first_seen(ids_df), table, update_counts, every)


def first_seen(df: DataFrame) -> DataFrame:
    """Deduplicate a watermarked stream, emitting each row in the batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side, before the shuffle.
    A row is new if it has been seen at only one batch timestamp; Spark reuses that timestamp when
    it replays a batch. The watermark evicts old state.
    """
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
