"""Reconciliation of the raw viewing logs: load outcomes and drift between deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    monotonically_increasing_id,
    struct,
    when,
)

from viewloom.functions.dates import utc_date
from viewloom.models.base import (
    WAS_WATCHED_CONDITION,
    clean_each_delivery,
    cleaned_columns,
    get_dedup_order,
)
from viewloom.models.enriched import left_join_user_and_episode
from viewloom.models.facts import HAS_DEVICE_CONDITION, in_calendar
from viewloom.operators.joins import union_all
from viewloom.operators.ranking import keep_first
from viewloom.operators.snapshots import get_latest_delivery, with_adjacent_deliveries
from viewloom.session import create_literal_df, materialise
from viewloom.sources.feeds import VIEWING_LOGS

OUTCOMES = (
    "old_delivery",
    "no_session_id",
    "bad_duration",
    "superseded",
    "unknown_user",
    "unknown_content",
    "no_device",
    "outside_calendar",
    "loaded",
)

_REJECTION_REASON_SQL = f"""
    CASE WHEN session_id IS NULL THEN 'no_session_id'
         WHEN ({WAS_WATCHED_CONDITION}) IS NOT TRUE THEN 'bad_duration' END"""


def find_dropped_rows(
    logs: DataFrame, users: DataFrame, contents: DataFrame
) -> DataFrame:
    """Return the latest delivery's raw rows excluded from the fact table, with their ``outcome``.

    Each row gets a ``row_id``, checkpointed so that task retries cannot change it. The outcome of
    each deduplicated row is joined back on ``row_id`` rather than ``session_id``, which can be
    heavily skewed.
    """
    latest_df = materialise(
        get_latest_delivery(logs).withColumn("row_id", monotonically_increasing_id())
    )
    valid_df = latest_df.filter(f"{_REJECTION_REASON_SQL} IS NULL").select(
        *cleaned_columns(VIEWING_LOGS), "row_id"
    )
    deduplicated_df = keep_first(
        valid_df, ["session_id"], [*get_dedup_order(VIEWING_LOGS), "row_id"]
    )
    outcome = (
        when(~col("user_known"), "unknown_user")
        .when(~col("content_known"), "unknown_content")
        .when(~expr(HAS_DEVICE_CONDITION), "no_device")
        .when(in_calendar(utc_date("start_timestamp")), "loaded")
        .otherwise("outside_calendar")
    )
    enriched_df = left_join_user_and_episode(deduplicated_df, users, contents)
    return (
        latest_df.join(
            enriched_df.select("row_id", outcome.alias("verdict")), "row_id", "left"
        )
        .selectExpr(
            *logs.columns,
            f"coalesce(verdict, {_REJECTION_REASON_SQL}, 'superseded') AS outcome",
        )
        .filter("outcome != 'loaded'")
    )


def count_outcomes(logs: DataFrame, dropped_df: DataFrame) -> DataFrame:
    """Count raw rows per outcome, including zeros. Latest rows not dropped count as loaded."""
    delivery_counts = logs.groupBy("ingestion_date").count()
    totals = delivery_counts.selectExpr(
        "sum(count) AS rows", "max_by(count, ingestion_date) AS newest"
    )
    partial_counts = [
        create_literal_df(
            logs.sparkSession,
            [(name, 0) for name in OUTCOMES],
            "outcome string, n long",
        ),
        totals.selectExpr(
            "stack(2, 'old_delivery', rows - newest, 'loaded', newest) AS (outcome, n)"
        ),
        dropped_df.selectExpr("stack(2, outcome, 1L, 'loaded', -1L) AS (outcome, n)"),
    ]
    return (
        union_all(partial_counts).groupBy("outcome").agg(F.sum("n").alias("row_count"))
    )


def compute_delivery_drift(logs: DataFrame) -> DataFrame:
    """Count the new, late-arriving and corrected sessions in each log delivery.

    A new session is late if it started before the date of the previous delivery, which should
    have included it. An existing session is corrected if it differs from its last delivered row.
    """
    key, *attributes = VIEWING_LOGS.columns
    state = struct(*attributes)
    window = Window.partitionBy(key).orderBy("ingestion_date")
    is_new = col("before").isNull()
    is_late = is_new & (utc_date("start_timestamp") < col("previous_date"))
    return (
        with_adjacent_deliveries(clean_each_delivery(VIEWING_LOGS, logs), logs)
        .withColumn("before", lag(state).over(window))
        .groupBy("ingestion_date")
        .agg(
            count("*").alias("sessions"),
            count_if(is_new).alias("new_sessions"),
            count_if(is_late).alias("late_sessions"),
            count_if(col("before") != state).alias("corrected_sessions"),
        )
    )
