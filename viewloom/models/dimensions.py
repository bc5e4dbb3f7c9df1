"""The five dimensions of the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, explode, expr, lit

from viewloom.functions import dates
from viewloom.functions.keys import surrogate_key
from viewloom.functions.sentiment import FRENCH_LEXICON, Lexicon
from viewloom.functions.viewing import BINGE_EPISODES, measures
from viewloom.models.enriched import (
    MENTION_COUNT_COLUMNS,
    aggregate_content_sentiment,
    aggregate_series_viewers,
)
from viewloom.operators.joins import lookup_join

CALENDAR_FIRST_DAY = date(2020, 1, 1)
CALENDAR_LAST_DAY = date(2030, 12, 30)


def dim_users(users: DataFrame, run_date: date) -> DataFrame:
    """Build one row per user. Account age is as of ``run_date``, so reruns are reproducible."""
    account_age = datediff(lit(run_date), "registration_date").cast("long")
    return users.select(
        surrogate_key("user_id").alias("user_sk"),
        "user_id",
        "country",
        "age",
        account_age.alias("days_since_registration"),
    )


def dim_content(
    contents: DataFrame,
    enriched: DataFrame,
    mentions: DataFrame,
    lexicon: Lexicon = FRENCH_LEXICON,
) -> DataFrame:
    """Build one row per episode, with viewing hours, cost per hour and mention sentiment."""
    viewing_hours = enriched.groupBy("content_id").agg(*measures("hours"))
    return (
        contents.join(viewing_hours, "content_id", "left")
        .join(aggregate_content_sentiment(mentions, lexicon), "content_id", "left")
        .fillna(0, ["hours", *MENTION_COUNT_COLUMNS])
        .withColumn("content_sk", surrogate_key("content_id"))
        .selectExpr(
            "content_sk",
            "content_id",
            "title",
            "season_number",
            "episode_number",
            "release_date",
            "production_type",
            "bigint(year(release_date)) AS release_year",
            "duration_minutes",
            "production_cost_euros",
            "hours AS total_viewing_hours",
            "try_divide(production_cost_euros, hours) AS cost_per_viewing_hour",
            "total_mentions",
            "avg_sentiment_score",
            "positive_mentions",
            "negative_mentions",
            "neutral_mentions",
            "try_divide(positive_mentions, total_mentions) AS positive_rate",
            "try_divide(negative_mentions, total_mentions) AS negative_rate",
        )
    )


def build_series_listings(contents: DataFrame) -> DataFrame:
    """Build one row per series, genre and age group.

    The surrogate key is derived from the series name only, so it may not be unique.
    """
    return (
        contents.groupBy("series_name", "genre", "target_age_group")
        .agg(
            expr("bigint(year(min(release_date))) AS first_release_year"),
            expr("count(DISTINCT season_number) AS total_seasons"),
            expr("count(DISTINCT episode_number) AS total_episodes"),
        )
        .select(surrogate_key("series_name").alias("series_sk"), "*")
    )


def dim_series(
    contents: DataFrame, enriched: DataFrame, min_binge_episodes: int = BINGE_EPISODES
) -> DataFrame:
    """Build the series listings with viewer and same-day binge watcher counts per series name."""
    is_binge_watcher = col("most_episodes_in_a_day") >= min_binge_episodes
    viewer_counts = (
        aggregate_series_viewers(enriched)
        .groupBy("series_name")
        .agg(
            count_if(is_binge_watcher).alias("binge_watchers_count"),
            count("*").alias("total_viewers"),
        )
    )
    listings = build_series_listings(contents)
    count_columns = ["binge_watchers_count", "total_viewers"]
    joined = lookup_join(listings, viewer_counts, "series_name", "left")
    return joined.select(*listings.columns, *count_columns).fillna(0, count_columns)


def dim_devices(sessions: DataFrame) -> DataFrame:
    """Build one row per device type and OS in the cleaned logs, excluding pairs with a null."""
    devices = sessions.select("device_type", "os").dropna().distinct()
    return devices.select(surrogate_key("device_type", "os").alias("device_sk"), "*")


def dim_date(
    spark: SparkSession,
    start_date: date = CALENDAR_FIRST_DAY,
    end_date: date = CALENDAR_LAST_DAY,
) -> DataFrame:
    """Build one row per day from ``start_date`` to ``end_date``, inclusive."""
    spine = dates.date_spine(lit(start_date), lit(end_date))
    days = spark.range(1, numPartitions=1).select(explode(spine).alias("full_date"))
    return days.select(
        dates.date_key("full_date").alias("date_sk"),
        "full_date",
        expr("bigint(year(full_date)) AS year"),
        expr("bigint(quarter(full_date)) AS quarter"),
        expr("bigint(month(full_date)) AS month"),
        dates.week_number("full_date").alias("week_number"),
        dates.day_name("full_date").alias("day_of_week"),
        dates.is_weekend("full_date").alias("is_weekend"),
    )
