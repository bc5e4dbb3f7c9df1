"""Entry points for model training and scoring on the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewloom.ml import churn, forecast, recommend, segments, sentiment, topics
from viewloom.sources.dataset import Dataset
from viewloom.workspace import open_models, get_session_warehouse

# Models are trained on data before these dates and evaluated on the rest.
LABELS_CUT_OFF = date(2025, 11, 2)
VIEWS_CUT_OFF = date(2025, 11, 16)


def sentiment_classifier(
    spark: SparkSession, data_dir: str, cut_off: date = LABELS_CUT_OFF
) -> DataFrame:
    """Classify the sentiment of every mention using a model trained on human labels."""
    mentions = open_models(spark, data_dir).base_social_media
    labels = Dataset(spark, data_dir).table("mention_labels")
    run_log = get_session_warehouse(spark).run_log("sentiment_classifier")
    return sentiment.classify_mentions(mentions, labels, cut_off, run_log)


def recommend_series(
    spark: SparkSession, data_dir: str, cut_off: date = VIEWS_CUT_OFF
) -> DataFrame:
    """Recommend the top five unseen series for each viewer."""
    models = open_models(spark, data_dir)
    views = models.compute("base_contents", "base_users", "base_viewing_logs").views
    return recommend.publish_recommendations(
        get_session_warehouse(spark), views, cut_off
    )


def predict_churn(
    spark: SparkSession, data_dir: str, cut_off: date = VIEWS_CUT_OFF
) -> DataFrame:
    """Predict each viewer's probability of being inactive for the two weeks from ``cut_off``."""
    run_log = get_session_warehouse(spark).run_log("predict_churn")
    return churn.predict_churn(open_models(spark, data_dir).views, cut_off, run_log)


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's genre shares and segment, and publish the segment profiles."""
    assignments = segments.assign_segments(
        segments.genre_shares(open_models(spark, data_dir).views)
    )
    get_session_warehouse(spark).publish(
        "ml", "segment_profiles", segments.describe_segments(assignments)
    )
    return assignments


def forecast_genre_hours(
    spark: SparkSession, data_dir: str, cut_off: date = VIEWS_CUT_OFF
) -> DataFrame:
    """Forecast daily viewing hours per genre for the fourteen days from ``cut_off``."""
    run_log = get_session_warehouse(spark).run_log("forecast_genre_hours")
    return forecast.forecast_genre_hours(
        open_models(spark, data_dir).views, cut_off, run_log
    )


def mention_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic breakdown of social mentions for each series."""
    models = open_models(spark, data_dir)
    stop_words = Dataset(spark, data_dir).table("stop_words")
    return topics.compute_series_topics(
        models.base_social_media, models.base_contents, stop_words
    )
