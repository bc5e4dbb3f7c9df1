"""Intermediate models that enrich sessions with user and episode data, and mentions with sentiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from viewloom.functions.dates import utc_date
from viewloom.functions.keys import surrogate_key
from viewloom.functions.numbers import exact_sum, total
from viewloom.functions.sentiment import (
    FRENCH_LEXICON,
    Lexicon,
    sentiment_class,
    sentiment_score,
)
from viewloom.functions.viewing import completion_rate, is_completed
from viewloom.operators.joins import lookup_join

MENTION_COUNT_COLUMNS = [
    "total_mentions",
    "positive_mentions",
    "negative_mentions",
    "neutral_mentions",
]


def viewing_enriched(
    sessions: DataFrame, users: DataFrame, contents: DataFrame
) -> DataFrame:
    """Inner join cleaned sessions to users and episodes, adding watch time and completion metrics."""
    contents = contents.withColumn("series_sk", surrogate_key("series_name"))
    joined = _join_user_and_episode(sessions, users, contents, "inner")
    rate = completion_rate("watch_duration_seconds", "duration_minutes")
    derived_columns = {
        "completion_rate": rate,
        "is_completed_view": is_completed(rate),
        "viewing_date": utc_date("start_timestamp"),
    }
    return joined.withColumns(derived_columns).selectExpr(
        "session_id",
        "user_id",
        "content_id",
        "series_sk",
        "watch_duration_seconds",
        "duration_minutes AS total_duration_minutes",
        "watch_duration_seconds / 60 AS view_duration_minutes",
        "completion_rate",
        "is_completed_view",
        "start_timestamp",
        "end_timestamp",
        "viewing_date",
        "device_type",
        "os",
        "country AS user_country",
        "age AS user_age",
        "registration_date",
        "title",
        "series_name",
        "genre",
        "target_age_group",
        "production_type",
        "release_date",
        "duration_minutes",
    )


def viewing_enriched_keep_orphans(
    sessions: DataFrame, users: DataFrame, contents: DataFrame
) -> DataFrame:
    """Enrich all cleaned sessions. Unmatched users or episodes are flagged and get null columns."""
    rate = expr("try_divide(watch_duration_seconds, duration_minutes * 60D)")
    return left_join_user_and_episode(sessions, users, contents).select(
        "session_id",
        "user_id",
        "content_id",
        "start_timestamp",
        "watch_duration_seconds",
        "device_type",
        "os",
        "user_known",
        "content_known",
        "country",
        "age",
        "genre",
        "production_type",
        col("duration_minutes").alias("content_duration_minutes"),
        rate.alias("completion_rate"),
        is_completed(rate).alias("is_completed_view"),
    )


def left_join_user_and_episode(
    sessions: DataFrame, users: DataFrame, contents: DataFrame
) -> DataFrame:
    """Left join sessions to users and episodes, adding ``user_known`` and ``content_known`` flags."""
    users = users.withColumn("user_known", lit(True))
    contents = contents.withColumn("content_known", lit(True))
    joined = _join_user_and_episode(sessions, users, contents, "left")
    return joined.fillna(False, ["user_known", "content_known"])


def _join_user_and_episode(
    sessions: DataFrame, users: DataFrame, contents: DataFrame, how: str
) -> DataFrame:
    with_user = lookup_join(sessions, users.drop("ingestion_date"), "user_id", how)
    return lookup_join(with_user, contents.drop("ingestion_date"), "content_id", how)


def aggregate_series_viewers(
    views: DataFrame, extra_group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the maximum number of distinct episodes watched in one day, per series and viewer.

    Repeat views are deduplicated before the single shuffle, so each group holds at most one entry
    per episode and day. Sorting makes each day's entries contiguous, so the longest streak of the
    same date gives the maximum.
    """
    streak_sql = "if(view.viewing_date <=> so_far.day, so_far.streak, 0L) + 1"
    longest_streak_sql = f"""aggregate(
        watched,
        struct(date(NULL) AS day, 0L AS streak, 0L AS longest),
        (so_far, view) -> struct(
            view.viewing_date AS day,
            {streak_sql} AS streak,
            greatest(so_far.longest, {streak_sql}) AS longest),
        so_far -> so_far.longest)"""
    group_keys = ["series_name", "user_id", *extra_group_keys]
    return (
        views.groupBy(*group_keys)
        .agg(
            expr("sort_array(collect_set(struct(viewing_date, content_id))) AS watched")
        )
        .selectExpr(*group_keys, f"{longest_streak_sql} AS most_episodes_in_a_day")
    )


def mention_sentiment(
    mentions: DataFrame, lexicon: Lexicon = FRENCH_LEXICON
) -> DataFrame:
    """Compute the keyword-based sentiment score and class of each cleaned mention."""
    score = sentiment_score("mention_text", lexicon).alias("sentiment_score")
    scored = mentions.select("mention_id", "content_id", "platform", score)
    return scored.withColumn("sentiment_class", sentiment_class("sentiment_score"))


def aggregate_content_sentiment(
    mentions: DataFrame, lexicon: Lexicon = FRENCH_LEXICON
) -> DataFrame:
    """Compute mention counts by sentiment and the mean score for each mentioned ``content_id``."""
    return (
        mention_sentiment(mentions, lexicon)
        .filter("content_id IS NOT NULL")
        .groupBy("content_id")
        .agg(
            expr("count(*) AS total_mentions"),
            expr("count_if(sentiment_score > 0) AS positive_mentions"),
            expr("count_if(sentiment_score < 0) AS negative_mentions"),
            expr("count_if(sentiment_score = 0) AS neutral_mentions"),
            expr("avg(sentiment_score) AS avg_sentiment_score"),
        )
    )


def social_engagement(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions, authors, likes and shares by content and platform, including null keys."""
    total_engagement = exact_sum("likes_count") + exact_sum("shares_count")
    return mentions.groupBy("content_id", "platform").agg(
        expr("count(*) AS mentions"),
        expr("count(DISTINCT author_id) AS authors"),
        total("likes_count").alias("likes"),
        total("shares_count").alias("shares"),
        total_engagement.try_cast("long").alias("total_engagement"),
    )
