"""Daily warehouse build: register views, write tables and run data tests."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewloom.models.base import with_loaded_at
from viewloom.models.graph import LAYER_BY_MODEL, LAYERS, Models
from viewloom.plans.ingest import ingest_feed, load_ingested_models
from viewloom.quality.suites import run_suite
from viewloom.session import run_in_parallel, create_literal_df
from viewloom.sources.feeds import FEEDS, FeedReader
from viewloom.sources.lake import Lake
from viewloom.storage.runs import FAILED, SUCCEEDED, RunLog
from viewloom.storage.warehouse import Warehouse

# Tables in a stage depend only on earlier stages, so they are written in parallel.
BUILD_STAGES = (
    ("viewing_enriched", "dim_users", "dim_devices", "dim_date"),
    ("fct_viewings", "dim_series", "dim_content"),
)
TABLES = tuple(name for stage in BUILD_STAGES for name in stage)
MAX_RETRIES = 2

# Direct upstream models of each table.
TABLE_DEPENDENCIES = {
    "viewing_enriched": ("base_contents", "base_users", "base_viewing_logs"),
    "dim_users": ("base_users",),
    "dim_devices": ("base_viewing_logs",),
    "dim_date": (),
    "fct_viewings": ("viewing_enriched", "base_contents"),
    "dim_series": ("viewing_enriched", "base_contents"),
    "dim_content": ("viewing_enriched", "base_contents", "base_social_media"),
}


def build_warehouse(
    warehouse: Warehouse, models: Models, log: RunLog, publish_after_tests: bool = False
) -> DataFrame:
    """Build and test all models, and return one summary row per model.

    Test failures mark the run as failed in its log. The tables are still replaced unless
    ``publish_after_tests`` is set. Pass the ``log`` of an interrupted run to resume it.
    """
    register_views(warehouse, models)
    if publish_after_tests:
        results_df = _write_audit_publish(warehouse, models, log)
    else:
        build_tables(warehouse, models, log)
        results_df = run_suite(warehouse, models.compute(*LAYERS["base"]), "all", log)
    return _summary(results_df)


def load_from_lake(
    lake: Lake,
    warehouse: Warehouse,
    run_date: date,
    log: RunLog,
    as_of: date | None = None,
) -> Models:
    """Ingest the lake's files, then build and test the star schema, even if a feed is late.

    If ``as_of`` is set, the models ignore later deliveries, so a run resumed on another day
    builds its remaining tables from the same deliveries.
    """
    latest_date = max(lake.dates(), default=run_date)
    missing = lake.missing_feeds(latest_date)
    log.record(
        "feeds_landed",
        FAILED if missing else SUCCEEDED,
        date=latest_date,
        missing=missing,
    )

    run_in_parallel(lake.spark, lambda feed: ingest_feed(lake, warehouse, feed), FEEDS)
    models = load_ingested_models(warehouse, run_date, as_of)
    build_tables(warehouse, models, log)
    run_suite(warehouse, models, "marts", log)
    return models


def backfill_facts(
    warehouse: Warehouse, read_feed: FeedReader, as_of: date
) -> DataFrame:
    """Backfill the fact table for ``as_of`` into a separate table, leaving the current one as is."""
    fact_df = Models(
        warehouse.spark, read_feed, run_date=as_of, as_of=as_of
    ).fct_viewings
    return warehouse.publish("backfill", f"fct_viewings_{as_of:%Y%m%d}", fact_df)


def register_views(warehouse: Warehouse, models: Models) -> None:
    """Register the source, staging and base views."""
    for feed in FEEDS:
        warehouse.register("raw", feed.table_name, models.raw(feed))
    for name in LAYERS["staging"]:
        warehouse.register("staging", name, models[name])
    for name in LAYERS["base"]:
        warehouse.register("base", name, with_loaded_at(models[name]))


def build_tables(
    warehouse: Warehouse,
    models: Models,
    log: RunLog,
    only: Collection[str] = TABLES,
    retries: int = MAX_RETRIES,
) -> set[str]:
    """Write the tables not yet marked as completed in ``log``, and return their names.

    Failures are retried up to ``retries`` times, each time resuming from the logged progress.
    Afterwards ``models`` reads from the persisted tables.
    """
    pending = set(only) - log.finished_steps()
    for attempt in range(retries + 1):
        try:
            _build_pending_tables(warehouse, models, log, only)
            break
        except Exception as error:
            log.finish(False, attempt=attempt + 1, error=repr(error))
            if attempt == retries:
                raise
    return pending


def _build_pending_tables(
    warehouse: Warehouse, models: Models, log: RunLog, only: Collection[str]
) -> None:
    def publish_table(name: str) -> None:
        df = models.for_storage(name)
        models.use(
            name, warehouse.publish(LAYER_BY_MODEL[name], name, df, as_of=models.as_of)
        )
        log.record(name)

    completed = log.finished_steps().intersection(TABLES)
    for name in completed:
        stored_df = warehouse.table(LAYER_BY_MODEL[name], name).read()
        models.use(name, warehouse.register(LAYER_BY_MODEL[name], name, stored_df))
    pending = set(only) - completed
    upstream = {
        dep for name in pending for dep in TABLE_DEPENDENCIES.get(name, ())
    } - completed
    upstream |= {dep for name in upstream for dep in TABLE_DEPENDENCIES.get(name, ())}
    models.compute(*(name for name in LAYERS["base"] if name in upstream))
    for stage in BUILD_STAGES:
        run_in_parallel(
            warehouse.spark, publish_table, [name for name in stage if name in pending]
        )


def _write_audit_publish(
    warehouse: Warehouse, models: Models, log: RunLog
) -> DataFrame:
    """Write draft table versions, test them, and publish them only if every test passes."""
    drafts = {}

    def write_draft(name: str) -> None:
        table = warehouse.table(LAYER_BY_MODEL[name], name)
        drafts[name] = table.draft(models.for_storage(name), as_of=models.as_of)
        models.use(name, table.read(version=drafts[name]))

    models.compute(*LAYERS["base"])
    for stage in BUILD_STAGES:
        run_in_parallel(warehouse.spark, write_draft, stage)
    results_df = run_suite(warehouse, models, "all", log)
    if log.status() == SUCCEEDED:
        for name in TABLES:
            warehouse.release(LAYER_BY_MODEL[name], name, drafts[name])
            log.record(name)
    return results_df


def _summary(results_df: DataFrame) -> DataFrame:
    metadata = [
        (name, layer, "table" if name in TABLES else "view")
        for name, layer in LAYER_BY_MODEL.items()
    ]
    stats_df = results_df.groupBy("model").agg(
        expr("max(tested_rows) AS row_count"),
        expr("count(*) AS test_count"),
        expr("count_if(NOT passed) AS failed_tests"),
    )
    schema = "model string, layer string, stored_as string"
    return create_literal_df(results_df.sparkSession, metadata, schema).join(
        stats_df, "model"
    )
