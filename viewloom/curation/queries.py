"""Predefined curation queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from viewloom.curation import catalogue, history, labels, privacy, viewing_times
from viewloom.sources.dataset import Dataset
from viewloom.workspace import open_models, get_session_warehouse

# This salt is public, so use it only for demo exports.
DEMO_SALT = "demo-salt"


def standardise_viewing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise session device, OS and country labels so that reports group them consistently."""
    mappings = Dataset(spark, data_dir).table("label_mappings")
    return labels.standard_viewing_labels(
        open_models(spark, data_dir).viewing_enriched, mappings
    )


def standardise_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise genres, fill missing series names, and report remaining genre conflicts."""
    mappings = Dataset(spark, data_dir).table("label_mappings")
    return labels.standard_catalogue(
        open_models(spark, data_dir).base_contents, mappings
    )


def catalogue_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit episodes for naming convention violations and collisions between expected ids."""
    return catalogue.audit_episode_ids(open_models(spark, data_dir).base_contents)


def episodes_by_series_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted episode ids, grouped by the series key parsed from each id."""
    return catalogue.episodes_by_series_key(open_models(spark, data_dir).base_contents)


def sample_show_titles(
    spark: SparkSession, data_dir: str, size: int = 30, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of shows from the external title list."""
    return catalogue.sample_shows(
        Dataset(spark, data_dir).table("title_list"), size, seed
    )


def repair_viewing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each session's watch duration and end time, and validate the logged end time."""
    return viewing_times.repair_viewing_times(
        open_models(spark, data_dir).base_viewing_logs
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history of each user's country, age and subscription."""
    versions = history.user_history(open_models(spark, data_dir).stg_users)
    return get_session_warehouse(spark).publish("history", "user_history", versions)


def views_with_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views with the user's country and age as of the viewing date."""
    models = open_models(spark, data_dir)
    return history.views_with_user_history(
        models.views, history.user_history(models.stg_users)
    )


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue change log, derived from its daily snapshots."""
    return history.catalogue_changes(open_models(spark, data_dir).stg_contents)


def pseudonymised_viewings(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Publish and return pseudonymised views, for user-level analysis without identifying users."""
    export = privacy.pseudonymised_viewings(open_models(spark, data_dir).views, salt)
    return get_session_warehouse(spark).publish(
        "exports", "pseudonymised_viewings", export
    )


def anonymised_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audience metrics for publication, with small groups pooled or suppressed."""
    return privacy.anonymised_audience(open_models(spark, data_dir).views)
