"""Predefined data quality checks for the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from viewloom.models.graph import LAYERS, Models
from viewloom.quality import monitoring, profile, reconciliation
from viewloom.quality.rules import TEST_KEY, failing_records
from viewloom.quality.suites import BASE_SUITE, run_suite
from viewloom.session import materialise
from viewloom.sources.dataset import Dataset
from viewloom.workspace import DEFAULT_RUN_DATE, open_models, get_session_warehouse


def _run(models: Models, suite_name: str) -> DataFrame:
    return run_suite(get_session_warehouse(models.spark), models, suite_name).drop(
        "tested_rows"
    )


def staging_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging tests over all deliveries to measure raw feed quality."""
    return _run(open_models(spark, data_dir), "staging")


def base_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the base models and enriched sessions for issues that remain after cleaning."""
    return _run(open_models(spark, data_dir).compute(*LAYERS["base"]), "base")


def mart_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the keys and values of the star schema that dashboards query."""
    models = open_models(spark, data_dir).find_repeated_sessions()
    models.compute("base_contents", "base_users").compute("viewing_enriched")
    # The fact table derives from the stored sessions without a shuffle, so skip materialising it.
    dimensions = (name for name in LAYERS["marts"] if name != "fct_viewings")
    return _run(models.compute(*dimensions), "marts")


def failing_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that fail each base test, and store the full records partitioned by test."""
    records = failing_records(
        open_models(spark, data_dir).compute(*LAYERS["base"]), BASE_SUITE
    )
    table = get_session_warehouse(spark).table(
        "audit", "failing_records", partition_by="test"
    )
    version = table.replace(records.withColumn("test", concat_ws(".", *TEST_KEY)))
    return table.read(version=version).select(*TEST_KEY, "record_id")


def viewing_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile log and fact row counts, and quarantine the latest delivery's dropped rows."""
    models = open_models(spark, data_dir)
    logs = models.stg_viewing_logs
    dropped_df = reconciliation.find_dropped_rows(
        logs, models.base_users, models.base_contents
    )
    quarantined_df = get_session_warehouse(spark).publish(
        "quarantine", "dropped_viewing_logs", dropped_df
    )
    return reconciliation.count_outcomes(logs, quarantined_df)


def viewing_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each log delivery revises earlier data, to show how stable metrics are."""
    return reconciliation.compute_delivery_drift(
        open_models(spark, data_dir).stg_viewing_logs
    )


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every delivery, including the change in its null rate."""
    return profile.profile_feeds(Dataset(spark, data_dir).read)


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, lines and bytes delivered on each date."""
    return monitoring.build_line_manifest(Dataset(spark, data_dir).table("feed_lines"))


def missing_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's missing dates. A gap on the latest date marks the run as failed."""
    row_counts = monitoring.count_rows_per_delivery(Dataset(spark, data_dir).read)
    gaps = materialise(monitoring.missing_feeds(materialise(row_counts)))
    overdue_feeds = sorted(gap.feed for gap in gaps.filter("is_newest_day").collect())
    get_session_warehouse(spark).run_log("feed_completeness").finish(
        not overdue_feeds, missing=overdue_feeds
    )
    return gaps.drop("is_newest_day")


def source_freshness(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report each feed's freshness as of ``run_date`` and the change in its row count."""
    return monitoring.freshness(
        monitoring.count_rows_per_delivery(Dataset(spark, data_dir).read), run_date
    )
