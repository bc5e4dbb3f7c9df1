"""Write feeds to the lake and to the compressed archive."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewloom.operators.joins import union_all
from viewloom.session import run_in_parallel, materialise
from viewloom.sources.feeds import FEEDS, Feed, FeedReader
from viewloom.sources.lake import Lake

logger = logging.getLogger(__name__)

# Compress the JSON feeds: they make up most of the lake and repeat column names in every record.
DEFAULT_COMPRESSION = {"csv": "none", "json": "gzip"}


class ArchiveMismatchError(RuntimeError):
    """Raised when the archived rows do not exactly match the source rows."""


def land_feeds(
    lake: Lake, read_feed: FeedReader, compression: str | None = None
) -> dict[Feed, list[date]]:
    """Land every delivery from ``read_feed``, and warn about dates that are still missing a feed.

    By default, JSON Lines files are gzipped and CSV is uncompressed. ``compression`` overrides both.
    """

    def land_feed(feed: Feed) -> list[date]:
        return lake.land(
            feed, read_feed(feed), compression or DEFAULT_COMPRESSION[feed.file_format]
        )

    landed_dates = run_in_parallel(lake.spark, land_feed, FEEDS)
    for day in sorted(set().union(*landed_dates)):
        if missing := lake.missing_feeds(day):
            logger.warning("the deliveries of %s lack %s", day, ", ".join(missing))
    return dict(zip(FEEDS, landed_dates, strict=True))


def build_manifest(lake: Lake) -> DataFrame:
    """Read the lake and return the row count, distinct id count and size of each delivery."""
    ids_df = union_all(
        lake.read(feed).selectExpr(
            "ingestion_date",
            f"'{feed.file_name}' AS file_name",
            f"nullif({feed.id_column}, '') AS id",
        )
        for feed in FEEDS
    )
    key_columns = ["ingestion_date", "file_name"]
    counts_df = ids_df.groupBy(*key_columns).agg(
        expr("count(*) AS row_count"), expr("count(DISTINCT id) AS distinct_ids")
    )
    return counts_df.join(
        lake.inventory().select(*key_columns, "size_bytes"), key_columns
    )


def archive_feeds(
    archive: Lake, read_feed: FeedReader, feeds: Sequence[Feed]
) -> DataFrame:
    """Archive feeds with gzip, read them back, and return metrics for each archived delivery.

    Raises ``ArchiveMismatchError`` unless the archived rows match the source, including duplicates.
    """

    def archive_feed(feed: Feed) -> DataFrame:
        source_df = read_feed(feed)
        dates = archive.land(feed, source_df, compression="gzip")
        return materialise(
            compare_with_source(feed, archive.read(feed, dates), source_df)
        )

    summary_df = union_all(run_in_parallel(archive.spark, archive_feed, feeds))
    mismatches = (
        summary_df.filter("NOT is_intact").select("feed", "ingestion_date").collect()
    )
    if mismatches:
        raise ArchiveMismatchError(
            ", ".join(f"{feed} of {day}" for feed, day in mismatches)
        )
    sizes_df = archive.inventory(feeds).withColumnRenamed(
        "size_bytes", "compressed_bytes"
    )
    columns = summary_df.drop("file_name", "is_intact").columns
    return summary_df.join(sizes_df, ["ingestion_date", "file_name"]).select(
        *columns, "compressed_bytes"
    )


def compare_with_source(
    feed: Feed, restored_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Return per-delivery metrics for the restored rows, and whether they match the source.

    A single aggregation over both inputs compares them as multisets and computes the metrics.
    """
    columns = ["ingestion_date", *feed.columns]
    combined_df = restored_df.selectExpr(*columns, "1 AS restored").union(
        source_df.selectExpr(*columns, "0")
    )
    string_columns = feed.columns_of_type("string")
    text_bytes = " + ".join(
        f"coalesce(octet_length({name}), 0L)" for name in string_columns
    )
    event_time = next(iter(feed.columns_of_type("timestamp")), "timestamp(NULL)")
    return (
        combined_df.groupBy(*columns)
        .agg(
            expr("sum(restored) AS copies"), expr("count_if(restored = 0) AS expected")
        )
        .groupBy("ingestion_date")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("count(*) AS distinct_rows"),
            expr(f"sum(copies * ({text_bytes})) AS text_bytes"),
            expr(f"min({event_time}) AS first_time"),
            expr(f"max({event_time}) AS last_time"),
            expr("every(copies = expected) AS is_intact"),
        )
        .selectExpr(
            f"'{feed.table_name}' AS feed", f"'{feed.file_name}' AS file_name", "*"
        )
    )
