"""Entry points that run the scheduled jobs against the tables in ``data_dir``.

Each starts from an empty lake or table and returns the stored output. Several deliberately rerun
or interrupt their job, so they also serve as recovery tests on a new cluster or file system.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewloom.curation import history, privacy
from viewloom.curation.queries import DEMO_SALT
from viewloom.models.graph import LAYER_BY_MODEL
from viewloom.operators.joins import union_all
from viewloom.operators.snapshots import get_latest_delivery
from viewloom.plans import build, daily, erasure, incremental, ingest, landing
from viewloom.session import run_in_parallel, create_literal_df
from viewloom.sources.dataset import Dataset
from viewloom.sources.feeds import CONTENTS, MENTIONS, USERS, VIEWING_LOGS, Feed
from viewloom.sources.lake import Lake
from viewloom.storage.warehouse import Warehouse
from viewloom.workspace import (
    DEFAULT_ENV,
    DEFAULT_RUN_DATE,
    OBSERVED_PERIOD,
    generate_folder_path,
    new_lake,
    create_warehouse,
    open_models,
    get_session_warehouse,
)

BACKFILL_DATE = date(2025, 10, 25)
FILE_LOAD_DATE = date(2025, 12, 4)
EARLIER_BUILD_DATE = date(2025, 9, 14)

_DAILY_RUNS_SCHEMA = (
    "run_date date, status string, missing_feeds long, rejected_lines long, test_count long, "
    "failed_tests long, failing_rows long, staging_rows long, base_rows long, fact_rows long, "
    "term_rows long"
)


def land_daily_feeds(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENV
) -> DataFrame:
    """Land all deliveries as files, replay the latest ones, and return the lake's manifest."""
    lake = new_lake(spark, env)
    dataset = Dataset(spark, data_dir)
    landing.land_feeds(lake, dataset.read)
    landing.land_feeds(lake, lambda feed: get_latest_delivery(dataset.read(feed)))
    return landing.build_manifest(lake)


def archive_feeds_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive viewing logs and mentions as gzipped JSON Lines, and verify every row."""
    read_feed = Dataset(spark, data_dir).read
    return landing.archive_feeds(new_lake(spark), read_feed, [VIEWING_LOGS, MENTIONS])


def _read_files(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = new_lake(spark)
    lines_df = Dataset(spark, data_dir).table("feed_lines")
    lake.land_lines(lines_df.filter(col("file_name") == feed.file_name))
    return ingest.ingest_feed(lake, create_warehouse(spark), feed)


def read_contents_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all catalogue files into typed rows, quarantining malformed lines."""
    return _read_files(spark, data_dir, CONTENTS)


def read_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all user files into typed rows, quarantining malformed lines."""
    return _read_files(spark, data_dir, USERS)


def read_viewing_logs_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all viewing-log files into typed rows, quarantining malformed lines."""
    return _read_files(spark, data_dir, VIEWING_LOGS)


def read_mentions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all mention files into typed rows, quarantining malformed lines."""
    return _read_files(spark, data_dir, MENTIONS)


def register_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register SQL views over the lake's files, and return counts per feed and date."""
    lake_root = generate_folder_path(spark, "lake")
    Lake(spark, lake_root, DEFAULT_ENV).land_lines(
        Dataset(spark, data_dir).table("feed_lines")
    )
    ingest.register_sources(spark, lake_root, DEFAULT_ENV)
    return ingest.describe_sources(spark, DEFAULT_ENV)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    env: str = DEFAULT_ENV,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build and test all fifteen models, and report row and failed test counts per model."""
    warehouse = get_session_warehouse(spark, env)
    models = open_models(spark, data_dir, run_date)
    return build.build_warehouse(warehouse, models, warehouse.run_log("build"))


def fct_viewings_as_of(
    spark: SparkSession, data_dir: str, as_of: date = BACKFILL_DATE
) -> DataFrame:
    """Backfill the fact table for ``as_of`` into a separate table, and return it."""
    return build.backfill_facts(
        get_session_warehouse(spark), Dataset(spark, data_dir).read, as_of
    )


def files_to_star(
    spark: SparkSession, data_dir: str, run_date: date = FILE_LOAD_DATE
) -> DataFrame:
    """Build, store and test the star schema from raw text files, and return its fact table."""
    lake = new_lake(spark)
    warehouse = create_warehouse(spark)
    lake.land_lines(Dataset(spark, data_dir).table("feed_lines"))
    return build.load_from_lake(
        lake, warehouse, run_date, warehouse.run_log("load")
    ).fct_viewings


def daily_run(spark: SparkSession, data_dir: str, env: str = DEFAULT_ENV) -> DataFrame:
    """Run the daily job for each day in the received files' date range, and summarise each run."""
    dataset = Dataset(spark, data_dir)
    lake = new_lake(spark, env)
    warehouse = Warehouse(
        spark, generate_folder_path(spark, "warehouse"), env, use_catalog=True
    )
    lines_df = dataset.table("feed_lines")
    day, end_date = lines_df.selectExpr(
        "min(ingestion_date)", "max(ingestion_date)"
    ).first()
    runs, row_counts = [], [0, 0, 0, 0]
    while day and day <= end_date:
        run = daily.run_day(lake, warehouse, day, dataset.table("stop_words"), lines_df)
        if run.status != daily.FEED_MISSING:
            row_counts = [run.rows_in("staging"), run.rows_in("base")]
            row_counts += [run.model_rows["fct_viewings"], run.model_rows["top_terms"]]
        test_stats = (run.test_count, len(run.failed_tests), run.failing_rows)
        runs.append(
            (
                day,
                run.status,
                len(run.missing_feeds),
                run.rejected_lines,
                *test_stats,
                *row_counts,
            )
        )
        day += timedelta(days=1)
    return warehouse.publish(
        "audit", "daily_runs", create_literal_df(spark, runs, _DAILY_RUNS_SCHEMA)
    )


def resume_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    earlier_build: date = EARLIER_BUILD_DATE,
    stop_after: tuple[str, ...] = ("viewing_enriched", "dim_users"),
) -> DataFrame:
    """Interrupt and resume a rebuild, and report published row counts before and after resuming."""
    warehouse = create_warehouse(spark)

    def run_build(
        run_id: str, as_of: date | None = None, only=build.TABLES
    ) -> set[str]:
        models = open_models(spark, data_dir, as_of=as_of)
        return build.build_tables(
            warehouse, models, warehouse.run_log("build", run_id), only
        )

    run_build("earlier", as_of=earlier_build)
    run_build("rebuild", only=stop_after)
    interim_counts_df = _count_table_rows(warehouse, "rows_at_stop")
    built_on_restart = run_build("rebuild")
    interim_counts_df = interim_counts_df.withColumn(
        "built_on_restart", col("table_name").isin(*built_on_restart)
    )
    return interim_counts_df.join(
        _count_table_rows(warehouse, "final_rows"), "table_name"
    )


def _count_table_rows(warehouse: Warehouse, alias: str) -> DataFrame:
    """Return the row count of each table's currently published version."""
    tables = {
        name: warehouse.table(LAYER_BY_MODEL[name], name).read()
        for name in build.TABLES
    }
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", f"count(*) AS {alias}")
        for name, df in tables.items()
    )


def append_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append the first version of each session, then replay the latest delivery."""
    warehouse = create_warehouse(spark)
    logs_df = Dataset(spark, data_dir).read(VIEWING_LOGS)
    table = incremental.load_deliveries(
        incremental.append_new_sessions, warehouse, logs_df
    )
    latest_date = max(incremental.list_loaded_dates(table))
    return incremental.append_new_sessions(warehouse, logs_df, latest_date).read()


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the latest record for each user, then replay the oldest delivery."""
    warehouse = create_warehouse(spark)
    users_df = Dataset(spark, data_dir).read(USERS)
    table = incremental.load_deliveries(incremental.upsert_users, warehouse, users_df)
    loaded_dates = incremental.list_loaded_dates(table)
    current_df = incremental.upsert_users(warehouse, users_df, min(loaded_dates)).read()
    return current_df.withColumn("in_newest", col("last_seen") == max(loaded_dates))


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts and watch seconds per day and episode, applying late corrections."""
    warehouse = create_warehouse(spark)
    logs_df = Dataset(spark, data_dir).read(VIEWING_LOGS)
    totals_df = incremental.load_deliveries(
        incremental.refresh_daily_totals, warehouse, logs_df
    ).read()
    return totals_df.withColumn("watch_seconds", col("watch_seconds").try_cast("long"))
