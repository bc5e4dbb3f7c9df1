"""Predefined queries that run the streaming jobs over the tables in ``data_dir``.

Deliveries are replayed in waves, oldest first. The job stops after each wave and restarts from its
checkpoint for the next one. Each query returns the final contents of the target table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from viewloom.session import run_in_parallel
from viewloom.sources.dataset import Dataset
from viewloom.sources.feeds import VIEWING_LOGS, Feed
from viewloom.storage.files import Location
from viewloom.streaming import ingest, jobs
from viewloom.streaming.replay import Replay
from viewloom.workspace import (
    generate_folder_path,
    new_lake,
    create_warehouse,
    open_models,
)

WAVES = 3


def _run_with_replay(
    spark: SparkSession, data_dir: str, job: jobs.LiveJob
) -> DataFrame:
    warehouse = create_warehouse(spark)
    models = open_models(spark, data_dir).compute(*job.lookups)

    def create_replay(feed: Feed) -> Replay:
        return Replay(
            feed,
            models.raw(feed),
            Location(spark, generate_folder_path(spark, "replay")),
            WAVES,
        )

    replays = dict(
        zip(job.feeds, run_in_parallel(spark, create_replay, job.feeds), strict=True)
    )
    lookups = {name: models.for_lookup(name) for name in job.lookups}
    for _ in range(WAVES):
        for replay in replays.values():
            replay.release_next_wave()
        job.start(
            warehouse, lambda feed: replays[feed].stream(), lookups
        ).awaitTermination()
    return job.read(warehouse)


def stream_ingest_viewing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the older viewing-log files, then the latest date's, and return the valid records."""
    lake = new_lake(spark)
    warehouse = create_warehouse(spark)
    lines = Dataset(spark, data_dir).table("feed_lines")
    lines = lines.filter(col("file_name") == VIEWING_LOGS.file_name)
    is_latest_date = (
        col("ingestion_date") == lines.select(F.max("ingestion_date")).scalar()
    )
    for wave_filter in (~is_latest_date, is_latest_date):
        lake.land_lines(lines.filter(wave_filter))
        ingest.ingest_files(lake, warehouse, VIEWING_LOGS).awaitTermination()
    records_table, _ = ingest.get_ingest_tables(warehouse, VIEWING_LOGS)
    return records_table.read()


def stream_enriched_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every delivered session, enriched with user and episode data."""
    sessions = _run_with_replay(spark, data_dir, jobs.ENRICHED_SESSIONS)
    return sessions.drop("end_timestamp", "device_type", "os")


def stream_hourly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session and viewer counts per hour and device, as shown on a live dashboard."""
    return _run_with_replay(spark, data_dir, jobs.HOURLY_AUDIENCE)


def stream_binge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who started a third episode of a series in a day, for screen-time reminders."""
    return _run_with_replay(spark, data_dir, jobs.BINGE_ALERTS)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visits to the service, extended and merged as late sessions arrive."""
    return _run_with_replay(spark, data_dir, jobs.USER_VISITS)


def stream_buzz_and_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewing and social media metrics per episode and day."""
    return _run_with_replay(spark, data_dir, jobs.BUZZ_AND_VIEWS)
