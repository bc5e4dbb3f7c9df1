"""Incremental loads that apply one delivery at a time instead of rebuilding the table.

Each table records its loaded delivery dates in the same commit as the data. Loads are therefore
idempotent and atomic: a replayed delivery is skipped, and an interrupted write commits nothing.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from viewloom.functions.dates import utc_date
from viewloom.models.base import clean_delivery
from viewloom.operators.ranking import keep_first
from viewloom.operators.snapshots import filter_by_delivery_date, list_delivery_dates
from viewloom.session import materialise
from viewloom.sources.feeds import USERS, VIEWING_LOGS
from viewloom.storage.tables import Table
from viewloom.storage.warehouse import Warehouse

# Loads the raw rows for one delivery date into the warehouse and returns the target table.
DeliveryLoader = Callable[[Warehouse, DataFrame, date], Table]

# Loading a date with no delivery creates an empty table.
_PLACEHOLDER_DELIVERY_DATE = date(1970, 1, 1)


def load_deliveries(
    loader: DeliveryLoader, warehouse: Warehouse, raw_df: DataFrame
) -> Table:
    """Load every delivery in ``raw_df``, oldest first. An empty feed produces an empty table."""
    for day in list_delivery_dates(raw_df) or [_PLACEHOLDER_DELIVERY_DATE]:
        table = loader(warehouse, raw_df, day)
    return table


def list_loaded_dates(table: Table) -> list[date]:
    """Return the delivery dates loaded into a table, in load order."""
    return [
        date.fromisoformat(day)
        for day in table.current().progress.get("deliveries", [])
    ]


def append_new_sessions(warehouse: Warehouse, logs_df: DataFrame, day: date) -> Table:
    """Append the delivery's sessions whose id is not yet stored, without rewriting any files."""
    table = warehouse.table("incremental", "sessions")
    loaded_dates = list_loaded_dates(table)
    if day not in loaded_dates:
        sessions_df = clean_delivery(
            VIEWING_LOGS, filter_by_delivery_date(logs_df, day)
        )
        if loaded_dates:
            sessions_df = sessions_df.join(
                table.read().select("session_id"), "session_id", "left_anti"
            )
        table.append(sessions_df, deliveries=[*loaded_dates, day])
    return table


def upsert_users(warehouse: Warehouse, users: DataFrame, day: date) -> Table:
    """Upsert a delivery into the current-state users table. Deliveries may arrive out of order."""
    table = warehouse.table("incremental", "users")
    loaded_dates = list_loaded_dates(table)
    if day in loaded_dates:
        return table
    key, *attributes = USERS.columns
    merged_df = clean_delivery(USERS, filter_by_delivery_date(users, day)).selectExpr(
        *USERS.columns, "ingestion_date AS first_seen", "ingestion_date AS last_seen"
    )
    if loaded_dates:
        keep_existing = "new.last_seen IS NULL OR old.last_seen > new.last_seen"
        merged_df = (
            table.read()
            .alias("old")
            .join(merged_df.alias("new"), key, "full")
            .selectExpr(
                key,
                *(
                    f"if({keep_existing}, old.{name}, new.{name}) AS {name}"
                    for name in attributes
                ),
                "least(old.first_seen, new.first_seen) AS first_seen",
                "greatest(old.last_seen, new.last_seen) AS last_seen",
            )
        )
    table.replace(merged_df, deliveries=[*loaded_dates, day])
    return table


def refresh_daily_totals(warehouse: Warehouse, logs_df: DataFrame, day: date) -> Table:
    """Incrementally update session counts and watch seconds per day and episode from a delivery.

    New and corrected sessions are appended to a change log with their before and after values.
    The deltas are then applied to the totals, rewriting only the affected date partitions.
    """
    change_log = warehouse.table("incremental", "session_changes")
    totals = warehouse.table("incremental", "daily_totals", partition_by="viewing_date")
    applied_dates = list_loaded_dates(totals)
    logged_dates = list_loaded_dates(change_log)
    if day in applied_dates:
        return totals
    if logged_dates != applied_dates and logged_dates[-1] != day:
        raise ValueError(
            f"finish the interrupted delivery of {logged_dates[-1]} before that of {day}"
        )
    if day < max(applied_dates, default=day):
        raise ValueError(
            f"the delivery of {day} is older than that of {applied_dates[-1]}"
        )
    if day not in logged_dates:
        change_log.append(
            _detect_session_changes(change_log, logs_df, day),
            deliveries=[*logged_dates, day],
        )

    updates_df = materialise(_compute_deltas(change_log.read_last_write()))
    partitions = totals.partitions_in(updates_df)
    if applied_dates:
        updates_df = _aggregate_daily_totals(
            updates_df.unionByName(totals.read(partitions))
        )
    totals.replace_partitions(
        updates_df.filter("sessions > 0"), partitions, deliveries=[*applied_dates, day]
    )
    return totals


def _detect_session_changes(
    change_log: Table, logs_df: DataFrame, day: date
) -> DataFrame:
    tracked_fields = struct(
        utc_date("start_timestamp").alias("viewing_date"),
        "content_id",
        col("watch_duration_seconds").alias("seconds"),
    )
    incoming_df = clean_delivery(VIEWING_LOGS, filter_by_delivery_date(logs_df, day))
    incoming_df = incoming_df.select(
        "session_id", "ingestion_date", tracked_fields.alias("after")
    )
    history_df = change_log.read() if change_log.exists() else incoming_df.limit(0)
    latest_df = keep_first(history_df, ["session_id"], ["ingestion_date DESC"])
    joined_df = incoming_df.join(
        latest_df.selectExpr("session_id", "after AS before"), "session_id", "left"
    )
    return joined_df.filter("after IS DISTINCT FROM before")


def _compute_deltas(changes_df: DataFrame) -> DataFrame:
    signed_df = changes_df.selectExpr(
        "stack(2, 1L, after, -1L, before) AS (sign, session)"
    ).selectExpr(
        "session.viewing_date",
        "session.content_id",
        "sign AS sessions",
        "CAST(sign * coalesce(session.seconds, 0) AS decimal(38, 0)) AS watch_seconds",
    )
    deltas_df = _aggregate_daily_totals(
        signed_df.dropna(subset=["viewing_date", "content_id"])
    )
    return deltas_df.filter("sessions != 0 OR watch_seconds != 0")


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("viewing_date", "content_id").agg(
        expr("sum(sessions) AS sessions"), expr("sum(watch_seconds) AS watch_seconds")
    )
