"""CLI with one subcommand per scheduled job. Exits with status 1 if a test or check fails."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from viewloom.models.graph import Models
from viewloom.operators.snapshots import filter_by_delivery_date
from viewloom.plans import build, daily, erasure, incremental, ingest, landing, reports
from viewloom.quality import monitoring
from viewloom.queries import discover_queries
from viewloom.session import create_literal_df, start_session
from viewloom.sources.dataset import SCHEMAS, Dataset
from viewloom.sources.feeds import (
    FEEDS,
    MENTIONS,
    USERS,
    VIEWING_LOGS,
    Feed,
    FeedReader,
)
from viewloom.sources.lake import Lake
from viewloom.storage.runs import SUCCEEDED
from viewloom.storage.warehouse import ENVIRONMENTS, Warehouse
from viewloom.streaming.ingest import ingest_files
from viewloom.streaming.jobs import LIVE_JOBS
from viewloom.workspace import OBSERVED_PERIOD, open_models

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewloom").setLevel(logging.INFO)
    succeeded = args.job(SparkSession.getActiveSession() or start_session(), args)
    return 0 if succeeded else 1


def _land(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write the raw tables in --data-dir to the lake as CSV and JSON Lines."""

    def read_feed(feed: Feed) -> DataFrame:
        df = Dataset(spark, args.data_dir).read(feed)
        return filter_by_delivery_date(df, args.date) if args.date else df

    lake = Lake(spark, args.lake, args.env)
    landing.land_feeds(lake, read_feed, {True: "gzip", False: "none"}.get(args.gzip))
    _show(lake.inventory().orderBy("ingestion_date", "file_name", ascending=False))
    return True


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest new files, then rebuild and test all models. Fail early if the day is incomplete."""
    lake = Lake(spark, args.lake, args.env)
    warehouse = _get_warehouse(spark, args)
    run = daily.run_day(
        lake,
        warehouse,
        args.run_date,
        _load_stop_words(spark, args),
        run_id=args.run_id,
    )
    return run.status == daily.PASSED


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build all models and run the data tests for each layer."""
    warehouse = _get_warehouse(spark, args)
    log = warehouse.run_log("build", args.run_id)
    _show(
        build.build_warehouse(
            warehouse, _get_models(spark, args), log, args.publish_after_tests
        )
    )
    return log.status() == SUCCEEDED


def _reports(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Refresh the aggregate marts and KPI tables of a built warehouse."""
    observed_period = (args.logs_since, args.run_date - timedelta(days=1))
    settings = reports.ReportSettings(_load_stop_words(spark, args), observed_period)
    warehouse = _get_warehouse(spark, args)
    models = _get_models(spark, args)
    _show(reports.refresh_reports(warehouse, models, settings, args.only))
    return True


def _erase(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Delete users who requested erasure on or before --run-date from every table."""
    warehouse = _get_warehouse(spark, args)
    requests = spark.read.parquet(args.requests)
    log = warehouse.run_log("erase")
    salt = Path(args.salt_file).read_text().rstrip("\n")
    _show(erasure.erase_users(warehouse, requests, args.run_date, salt, log))
    if args.catalog:
        ingest.register_persistent_views(warehouse, args.run_date)
    return log.status() == SUCCEEDED


def _backfill(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Backfill the fact table as of --run-date."""
    _show(
        build.backfill_facts(
            _get_warehouse(spark, args), _reader(spark, args), args.run_date
        )
    )
    return True


def _increment(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Incrementally load new deliveries into the session, user and daily totals tables."""
    warehouse = _get_warehouse(spark, args)
    read = _reader(spark, args)
    incremental.load_deliveries(
        incremental.append_new_sessions, warehouse, read(VIEWING_LOGS)
    )
    incremental.load_deliveries(incremental.upsert_users, warehouse, read(USERS))
    incremental.load_deliveries(
        incremental.refresh_daily_totals, warehouse, read(VIEWING_LOGS)
    )
    return True


def _archive(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Archive the viewing logs and mentions with gzip, and verify every row against the source."""
    archive = Lake(spark, args.archive, args.env)
    _show(
        landing.archive_feeds(archive, _reader(spark, args), [VIEWING_LOGS, MENTIONS])
    )
    return True


def _freshness(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check that every feed was delivered on --run-date."""
    report = monitoring.freshness(
        monitoring.count_rows_per_delivery(_reader(spark, args)), args.run_date
    )
    _show(report)
    return report.filter("NOT is_fresh").isEmpty()


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest one feed's files as they land."""
    feed = next(feed for feed in FEEDS if feed.name == args.feed)
    lake = Lake(spark, args.lake, args.env)
    ingest_files(lake, _get_warehouse(spark, args), feed, args.every).awaitTermination()
    return True


def _live(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Keep one live table up to date from the files that land in the lake."""
    job = LIVE_JOBS[args.table]
    lake = Lake(spark, args.lake, args.env)
    models = _get_models(spark, args).compute(*job.lookups)
    lookups = {name: models.for_lookup(name) for name in job.lookups}
    job.start(
        _get_warehouse(spark, args), lake.read_stream, lookups, args.every
    ).awaitTermination()
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a predefined query and preview the result, or write it to --output."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)
    return True


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.env, args.catalog)


def _load_stop_words(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.stop_words:
        return spark.read.parquet(args.stop_words)
    return create_literal_df(spark, [], SCHEMAS["stop_words"])


def _reader(spark: SparkSession, args: argparse.Namespace) -> FeedReader:
    if args.data_dir:
        return Dataset(spark, args.data_dir).read
    return lambda feed: ingest.read_ingested_rows(_get_warehouse(spark, args), feed)


def _get_models(spark: SparkSession, args: argparse.Namespace) -> Models:
    if args.data_dir:
        return open_models(spark, args.data_dir, args.run_date, as_of=args.run_date)
    return ingest.load_ingested_models(
        _get_warehouse(spark, args), args.run_date, as_of=args.run_date
    )


def _show(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    def option(flag: str, **kwargs) -> argparse.ArgumentParser:
        parent_parser = argparse.ArgumentParser(add_help=False)
        parent_parser.add_argument(flag, **kwargs)
        return parent_parser

    today = datetime.now(timezone.utc).date()
    env = option("--env", choices=ENVIRONMENTS, default="dev")
    lake = option("--lake", required=True, help="root folder of the lakes")
    data_dir = option("--data-dir", required=True, help="folder of Parquet tables")
    run_date = option(
        "--run-date", type=date.fromisoformat, default=today, help="default: today"
    )
    run_id = option(
        "--run-id", help="name of the run; give it again to resume a stopped run"
    )
    trigger_interval = option(
        "--every", help="such as '1 minute'; default: take what has landed, then end"
    )
    stop_words = option(
        "--stop-words", help="Parquet table of the words that word clouds omit"
    )
    warehouse_options = [
        env,
        option("--warehouse", required=True, help="root folder of the warehouses"),
        option(
            "--catalog", action="store_true", help="also enter tables in the metastore"
        ),
    ]
    raw_input_options = [
        *warehouse_options,
        run_date,
        option(
            "--data-dir",
            help="folder of raw Parquet tables; default: what 'load' ingested",
        ),
    ]
    options_by_job = {
        _land: [
            env,
            lake,
            data_dir,
            option("--date", type=date.fromisoformat, help="land only this delivery"),
            option(
                "--gzip",
                action=argparse.BooleanOptionalAction,
                help="compress all feeds, or none; by default only the JSON feeds",
            ),
        ],
        _load: [*warehouse_options, lake, run_date, run_id, stop_words],
        _build: [
            *raw_input_options,
            run_id,
            option("--publish-after-tests", action="store_true"),
        ],
        _reports: [
            *raw_input_options,
            stop_words,
            option(
                "--logs-since",
                type=date.fromisoformat,
                default=OBSERVED_PERIOD[0],
                help="first day that the viewing logs cover; default: %(default)s",
            ),
            option(
                "--only",
                nargs="+",
                choices=reports.REPORTS,
                default=list(reports.REPORTS),
            ),
        ],
        _erase: [
            *warehouse_options,
            run_date,
            option(
                "--requests",
                required=True,
                help="Parquet table of user_id and requested_on",
            ),
            option(
                "--salt-file",
                required=True,
                help="file with the salt of exported pseudonyms",
            ),
        ],
        _backfill: raw_input_options,
        _increment: raw_input_options,
        _archive: [
            *raw_input_options,
            option("--archive", required=True, help="root folder of archives"),
        ],
        _freshness: raw_input_options,
        _stream: [
            *warehouse_options,
            lake,
            option(
                "--feed",
                choices=[feed.name for feed in FEEDS],
                default=VIEWING_LOGS.name,
            ),
            trigger_interval,
        ],
        _live: [
            option("table", choices=LIVE_JOBS),
            *raw_input_options,
            lake,
            trigger_interval,
        ],
        _query: [
            option(
                "name",
                choices=discover_queries(),
                metavar="NAME",
                help="one of %(choices)s",
            ),
            data_dir,
            option("--output", help="new folder for the result, as Parquet"),
        ],
    }
    parser = argparse.ArgumentParser(prog="viewloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job, options in options_by_job.items():
        name = job.__name__.removeprefix("_")
        subparser = subparsers.add_parser(name, parents=options, help=job.__doc__)
        subparser.set_defaults(job=job)
    return parser
