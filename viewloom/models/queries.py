"""Predefined queries that each build one model from the raw tables in ``data_dir``.

Base models are registered as views. Published models overwrite their previous version and are
read back from storage.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewloom.models import enriched, facts, star
from viewloom.models.base import with_loaded_at
from viewloom.models.graph import LAYER_BY_MODEL, LAYERS, Models
from viewloom.workspace import DEFAULT_RUN_DATE, open_models, get_session_warehouse

MONTHLY_BREAKDOWN = (
    "year",
    "month",
    "genre",
    "production_type",
    "device_type",
    "country",
)


def _get_model_view(models: Models, name: str) -> DataFrame:
    get_session_warehouse(models.spark).register(
        LAYER_BY_MODEL[name], name, with_loaded_at(models[name])
    )
    return models[name]


def _publish_model_table(models: Models, name: str) -> DataFrame:
    return get_session_warehouse(models.spark).publish(
        LAYER_BY_MODEL[name], name, models.for_storage(name)
    )


def base_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the current catalogue, keeping each episode's latest release."""
    return _get_model_view(open_models(spark, data_dir), "base_contents")


def base_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate current accounts, keeping each user's earliest registration."""
    return _get_model_view(open_models(spark, data_dir), "base_users")


def base_viewing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate current sessions with watch time, keeping the latest start of each."""
    return _get_model_view(open_models(spark, data_dir), "base_viewing_logs")


def base_social_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate current posts, keeping each mention's latest publication."""
    return _get_model_view(open_models(spark, data_dir), "base_social_media")


def viewing_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sessions to users and episodes to build the wide table that feeds the marts."""
    return _publish_model_table(open_models(spark, data_dir), "viewing_enriched")


def viewing_enriched_keep_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all sessions, including those with no matching user or episode."""
    models = open_models(spark, data_dir)
    return enriched.viewing_enriched_keep_orphans(
        models.base_viewing_logs, models.base_users, models.base_contents
    )


def dim_users(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the user dimension, with account age as of ``run_date``."""
    return _publish_model_table(open_models(spark, data_dir, run_date), "dim_users")


def dim_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the episode dimension, with cost, audience and social media metrics."""
    return _publish_model_table(open_models(spark, data_dir), "dim_content")


def dim_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series dimension, with season, viewer and binge-watching metrics."""
    return _publish_model_table(open_models(spark, data_dir), "dim_series")


def dim_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device dimension, with one row per observed device type and OS combination."""
    return _publish_model_table(open_models(spark, data_dir), "dim_devices")


def fct_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the viewing fact table, with foreign keys to the five dimensions."""
    return _publish_model_table(open_models(spark, data_dir), "fct_viewings")


def fct_viewings_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table for export that includes every session, with rounded metrics."""
    fact_df = facts.fct_viewings_rounded(viewing_enriched_keep_orphans(spark, data_dir))
    return get_session_warehouse(spark).publish(
        "marts", "fct_viewings_rounded", fact_df
    )


def star_report(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = MONTHLY_BREAKDOWN
) -> DataFrame:
    """Aggregate views, viewers and hours by any dimension attributes in the star schema."""
    models = (
        open_models(spark, data_dir).compute(*LAYERS["base"]).compute("fct_viewings")
    )
    return star.star_report(models, *attributes)
