"""Pseudonymised and anonymised exports that protect viewers, most of whom are children."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from viewloom.functions.keys import pseudonymise_id
from viewloom.functions.viewing import age_band, measures

MIN_PUBLISHED_GROUP_SIZE = 10


def pseudonymised_viewings(views: DataFrame, salt: str) -> DataFrame:
    """Return views with ids pseudonymised, ages bucketed into bands and times reduced to dates.

    Under-15s are flagged because their data may be used only with parental consent.
    """
    if not salt:
        raise ValueError(
            "without a salt, anyone who knows an id can compute its pseudonym"
        )
    return views.select(
        pseudonymise_id("session_id", salt).alias("session_pseudonym"),
        pseudonymise_id("user_id", salt).alias("user_pseudonym"),
        age_band("user_age").alias("age_band"),
        expr("user_age < 15 AS is_under_15"),
        "content_id",
        "viewing_date",
        "device_type",
        "watch_duration_seconds",
    )


def anonymised_audience(
    views: DataFrame, min_viewers: int = MIN_PUBLISHED_GROUP_SIZE
) -> DataFrame:
    """Aggregate views by genre, country and age band, with at least ``min_viewers`` users per row.

    Smaller groups are pooled per genre, and suppressed if the pool is still too small. Each user
    has one country and one age, so a genre's groups are disjoint and viewer counts are additive.
    """
    measure_names = ("unique_viewers", "views", "hours")
    grouped_views = views.groupBy(
        "genre", "user_country", age_band("user_age").alias("band")
    )
    return (
        grouped_views.agg(*measures(*measure_names))
        .withColumn("is_pooled", col("unique_viewers") < min_viewers)
        .groupBy(
            "genre",
            expr("if(is_pooled, NULL, user_country) AS country"),
            expr("if(is_pooled, NULL, band) AS age_band"),
            "is_pooled",
        )
        .agg(*(F.sum(name).alias(name) for name in measure_names))
        .filter(col("unique_viewers") >= min_viewers)
    )
