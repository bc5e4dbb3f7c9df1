"""Predefined queries on the social mentions in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from viewloom.functions.sentiment import FRENCH_LEXICON, Lexicon
from viewloom.models import enriched
from viewloom.social import matching
from viewloom.sources.dataset import Dataset
from viewloom.workspace import open_models, get_session_warehouse


def mention_sentiment(
    spark: SparkSession, data_dir: str, lexicon: Lexicon = FRENCH_LEXICON
) -> DataFrame:
    """Score each mention's sentiment using the positive and negative words in ``lexicon``."""
    return enriched.mention_sentiment(
        open_models(spark, data_dir).base_social_media, lexicon
    )


def episode_sentiment(
    spark: SparkSession, data_dir: str, lexicon: Lexicon = FRENCH_LEXICON
) -> DataFrame:
    """Aggregate mention sentiment per episode id, including ids missing from the catalogue."""
    return enriched.aggregate_content_sentiment(
        open_models(spark, data_dir).base_social_media, lexicon
    )


def social_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate likes and shares per episode and platform, and publish the result as a model."""
    engagement = open_models(spark, data_dir).social_engagement
    return get_session_warehouse(spark).publish(
        "intermediate", "social_engagement", engagement
    )


def match_mentions_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match mentions to episodes by title, for use when a content id is missing or unreliable."""
    models = open_models(spark, data_dir)
    return matching.match_by_title(models.base_social_media, models.base_contents)


def match_mentions_with_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an episode for unmatched mentions whose title contains a single typo."""
    models = open_models(spark, data_dir)
    return matching.match_with_typos(models.base_social_media, models.base_contents)
