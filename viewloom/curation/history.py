"""User and episode change history, derived from successive snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from viewloom.models.base import clean_each_delivery
from viewloom.operators.joins import lookup_join
from viewloom.operators.snapshots import build_scd2_intervals, with_adjacent_deliveries
from viewloom.sources.feeds import CONTENTS, USERS

TRACKED_USER_COLUMNS = ("country", "age", "subscription_type")


def user_history(staged_users: DataFrame) -> DataFrame:
    """Build the SCD Type 2 user history, with a new version whenever a tracked column changes."""
    snapshots = clean_each_delivery(USERS, staged_users)
    return build_scd2_intervals(snapshots, "user_id", TRACKED_USER_COLUMNS)


def views_with_user_history(views: DataFrame, history: DataFrame) -> DataFrame:
    """Join each view to the user version valid on its date, falling back to the first version.

    A user has at most one version per delivery, so this point-in-time join is an equi-join with a
    cheap residual filter.
    """
    validity_condition = "(viewing_date >= valid_from OR version_no = 1) AND (viewing_date < valid_to OR is_current)"
    return (
        lookup_join(views, history, "user_id", "inner")
        .filter(validity_condition)
        .selectExpr(
            "session_id",
            "user_id",
            "viewing_date",
            "version_no",
            "country AS country_then",
            "age AS age_then",
            "user_country AS country_now",
            "country IS DISTINCT FROM user_country AS has_moved",
            "viewing_date < valid_from AS before_history",
        )
    )


def catalogue_changes(staged_contents: DataFrame) -> DataFrame:
    """Return the episodes added, changed or removed in each delivery since the previous one.

    Each cleaned row is emitted twice: as the "after" state of its own delivery and the "before"
    state of the next. A single aggregation then compares all consecutive deliveries.
    """
    key, *attributes = CONTENTS.columns
    diff_exprs = (
        f"if(before.{name} IS DISTINCT FROM after.{name}, '{name}', NULL)"
        for name in sorted(attributes)
    )
    return (
        with_adjacent_deliveries(
            clean_each_delivery(CONTENTS, staged_contents), staged_contents
        )
        .withColumn("state", struct(*attributes))
        .selectExpr(
            key,
            "stack(2, ingestion_date, NULL, state, next_date, state, NULL)"
            " AS (ingestion_date, before, after)",
        )
        .filter("ingestion_date IS NOT NULL")
        .groupBy("ingestion_date", key)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            "ingestion_date",
            key,
            "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'"
            " ELSE 'changed' END AS change_type",
            f"if(change_type = 'changed', concat_ws(',', {', '.join(diff_exprs)}), NULL)"
            " AS changed_columns",
        )
    )
