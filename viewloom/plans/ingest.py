"""Ingest lake files into the warehouse's raw layer, as views or as persisted, parsed tables."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from viewloom.models.base import base_view_sql, build_staging_model
from viewloom.models.graph import LAYERS, Models
from viewloom.operators.joins import union_all
from viewloom.sources.feeds import FEEDS, Feed
from viewloom.sources.lake import Lake
from viewloom.sources.parsing import accepted_rows, rejected_lines
from viewloom.storage.files import Location
from viewloom.storage.tables import Table, get_partition_values
from viewloom.storage.warehouse import ENVIRONMENTS, Warehouse, get_view_name

logger = logging.getLogger(__name__)


def register_sources(
    spark: SparkSession, lake_root: str, env: str, dates: Sequence[date] | None = None
) -> list[str]:
    """Create or replace each feed's views over the lake's files, and return their SQL names.

    Each feed gets a source, a staging and a quarantine view. The views cover the files present at
    registration, optionally limited to ``dates``. Nothing is registered for an unknown environment.
    """
    if env not in ENVIRONMENTS:
        logger.warning("no sources registered: %r is not one of %s", env, ENVIRONMENTS)
        return []
    lake = Lake(spark, lake_root, env)
    view_names = []
    for feed in FEEDS:
        parsed_df = lake.scan(feed, dates)
        source_df = accepted_rows(feed, parsed_df)
        views = (
            source_df,
            build_staging_model(feed, source_df),
            rejected_lines(feed, parsed_df),
        )
        for name, view_df in zip(_view_names(feed, env), views, strict=True):
            view_df.createOrReplaceTempView(name)
            view_names.append(name)
    return view_names


def describe_sources(spark: SparkSession, env: str) -> DataFrame:
    """Count accepted rows, rejected lines and distinct ids per registered feed and date."""
    status_dfs = []
    for feed in FEEDS:
        _, staging_df, rejected_df = map(spark.table, _view_names(feed, env))
        key_exprs = (f"'{feed.file_name}' AS file_name", "ingestion_date")
        status_dfs.append(
            staging_df.selectExpr(*key_exprs, "true AS ok", f"{feed.id_column} AS id")
        )
        status_dfs.append(
            rejected_df.selectExpr(*key_exprs, "false AS ok", "string(NULL) AS id")
        )
    return (
        union_all(status_dfs)
        .groupBy("file_name", "ingestion_date")
        .agg(
            expr("count_if(ok) AS accepted_rows"),
            expr("count_if(NOT ok) AS rejected_lines"),
            expr("count(DISTINCT id) AS distinct_ids"),
        )
    )


def _view_names(feed: Feed, env: str) -> tuple[str, str, str]:
    return (
        get_view_name(env, "raw", feed.table_name),
        get_view_name(env, "staging", f"stg_{feed.name}"),
        get_view_name(env, "quarantine", f"rejected_{feed.name}"),
    )


def raw_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of a feed's parsed lines, both valid and malformed."""
    return warehouse.table("raw", feed.table_name, "ingestion_date", rebalance=False)


def read_ingested_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the valid records from all ingested deliveries of a feed."""
    return accepted_rows(feed, raw_table(warehouse, feed).read())


def load_ingested_models(
    warehouse: Warehouse, run_date: date, as_of: date | None = None
) -> Models:
    """Return the models, pinned to the current version of each raw table."""
    versions = {feed: raw_table(warehouse, feed).current() for feed in FEEDS}
    partitions = {
        feed: [date.fromisoformat(day) for day in get_partition_values(version.folders)]
        for feed, version in versions.items()
    }

    def read_feed(feed: Feed) -> DataFrame:
        return accepted_rows(
            feed, raw_table(warehouse, feed).read(version=versions[feed])
        )

    return Models(warehouse.spark, read_feed, run_date, as_of, partitions)


def quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of a feed's lines that failed to parse."""
    return warehouse.table("quarantine", f"rejected_{feed.name}", "ingestion_date")


def ingest_feed(lake: Lake, warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Sync a feed's raw and quarantine tables with the lake, and return the valid records.

    Ingestion is incremental: later runs parse only new or replaced deliveries.
    """
    table = raw_table(warehouse, feed)
    quarantine = quarantine_table(warehouse, feed)
    ingested = quarantine.current().progress.get("deliveries", {})
    landed = {
        str(row.ingestion_date): [row.file_count, row.size_bytes, row.modified_millis]
        for row in lake.inventory([feed]).collect()
    }
    pending_dates = [
        date.fromisoformat(day)
        for day, stats in landed.items()
        if ingested.get(day) != stats
    ]
    if pending_dates or not quarantine.exists():
        table.replace_partitions(lake.scan(feed, pending_dates), pending_dates)
        # Commit progress with the second write, so a failure in between only causes reprocessing.
        rejected_df = rejected_lines(feed, table.read(pending_dates))
        quarantine.replace_partitions(
            rejected_df, pending_dates, deliveries=ingested | landed
        )
    return read_ingested_rows(warehouse, feed)


def register_persistent_views(warehouse: Warehouse, as_of: date = date.max) -> None:
    """Register the source, staging and base views of the ingested feeds in the metastore.

    Each source view unions one SELECT per delivery up to ``as_of``, so date filters can prune them.
    """
    for feed, staging_name, base_name in zip(
        FEEDS, LAYERS["staging"], LAYERS["base"], strict=True
    ):
        table = raw_table(warehouse, feed)
        columns = ", ".join(feed.columns)
        selects = [f"SELECT inline(from_json('[]', 'array<struct<{feed.schema}>>'))"]
        for path in table.paths(table.current()):
            if (day := date.fromisoformat(path.rpartition("=")[2])) <= as_of:
                partition_uri = Location(warehouse.spark, path).absolute_uri()
                selects.append(
                    f"SELECT {columns}, DATE '{day}' AS ingestion_date"
                    f" FROM parquet.`{partition_uri}` WHERE bad_line IS NULL"
                )
        source_view = warehouse.define_view(
            "raw", feed.table_name, " UNION ALL ".join(selects)
        )
        staging_view = warehouse.define_view(
            "staging", staging_name, f"SELECT * FROM {source_view}"
        )
        warehouse.define_view("base", base_name, base_view_sql(feed, staging_view))
