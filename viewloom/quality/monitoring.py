"""Monitor feed completeness, freshness and volume.

Feeds are first aggregated to one row per feed and date, so window partitions stay small.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when

from viewloom.functions.dates import date_spine
from viewloom.functions.numbers import rounded_quotient
from viewloom.operators.joins import union_all
from viewloom.session import create_literal_df
from viewloom.sources.feeds import FEEDS, FeedReader

BYTES_PER_MB = 1 << 20


def count_rows_per_delivery(read_feed: FeedReader) -> DataFrame:
    """Count raw rows per ``feed`` and ``ingestion_date``."""
    feed_dfs = (
        read_feed(f).selectExpr(f"'{f.table_name}' AS feed", "ingestion_date")
        for f in FEEDS
    )
    return (
        union_all(feed_dfs)
        .groupBy("feed", "ingestion_date")
        .agg(expr("count(*) AS row_count"))
    )


def missing_feeds(counts_df: DataFrame) -> DataFrame:
    """Return one row per date and feed with no delivery, within the overall delivery date range."""
    date_range_df = counts_df.selectExpr(
        "min(ingestion_date) AS first", "max(ingestion_date) AS last"
    )
    dates_df = date_range_df.select(
        explode(date_spine("first", "last")).alias("ingestion_date"), "last"
    )
    expected_df = dates_df.withColumn(
        "feed", explode(lit([feed.table_name for feed in FEEDS]))
    )
    delivery_date = when(col("row_count").isNotNull(), col("ingestion_date"))
    running_window = Window.partitionBy("feed").orderBy("ingestion_date")
    return (
        expected_df.join(counts_df, ["ingestion_date", "feed"], "left")
        .withColumn(
            "feeds_present",
            count(delivery_date).over(Window.partitionBy("ingestion_date")),
        )
        .withColumn("last_delivery", F.max(delivery_date).over(running_window))
        .filter("row_count IS NULL")
        .selectExpr(
            "ingestion_date",
            "feed",
            "feeds_present",
            "last_delivery",
            "ingestion_date = last AS is_newest_day",
        )
    )


def freshness(counts_df: DataFrame, run_date: date, max_age_days: int = 0) -> DataFrame:
    """Return each feed's last two deliveries and the age of the latest, including empty feeds."""
    feeds_df = create_literal_df(
        counts_df.sparkSession, [(f.table_name,) for f in FEEDS], "feed string"
    )
    deliveries_desc = expr(
        "sort_array(collect_list(struct(ingestion_date, row_count)), false)"
    )
    age_expr = f"bigint(datediff(DATE '{run_date}', latest[0].ingestion_date))"
    history_df = counts_df.groupBy("feed").agg(deliveries_desc.alias("latest"))
    return feeds_df.join(history_df, "feed", "left").selectExpr(
        "feed",
        "latest[0].ingestion_date AS newest_date",
        "get(latest, 1).ingestion_date AS previous_date",
        "coalesce(latest[0].row_count, 0) AS newest_rows",
        "coalesce(get(latest, 1).row_count, 0) AS previous_rows",
        f"{age_expr} AS age_days",
        f"({age_expr} <= {max_age_days}) IS TRUE AS is_fresh",
    )


def build_line_manifest(lines_df: DataFrame) -> DataFrame:
    """Count files, lines and bytes per date and feed. Daily subtotals have a null ``file_name``."""
    file_stats_df = (
        lines_df.filter(col("file_name").isin([feed.file_name for feed in FEEDS]))
        .groupBy("ingestion_date", "file_name", "file_id")
        .agg(
            expr("count(*) AS lines"), expr("sum(octet_length(line_text) + 1) AS bytes")
        )
    )
    grouping_sets = [["ingestion_date", "file_name"], ["ingestion_date"]]
    return (
        file_stats_df.groupingSets(grouping_sets, "ingestion_date", "file_name")
        .agg(
            expr("count(DISTINCT file_name) AS feed_count"),
            expr("count(DISTINCT file_id) AS file_count"),
            expr("sum(lines) AS line_count"),
            expr("sum(bytes) AS size_bytes"),
        )
        .withColumn("size_mb", rounded_quotient("size_bytes", lit(BYTES_PER_MB), 2))
    )
