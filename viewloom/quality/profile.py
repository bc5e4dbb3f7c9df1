"""Column profiling of the raw deliveries, to detect upstream changes that no test covers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag

from viewloom.operators.joins import union_all
from viewloom.sources.feeds import FEEDS, Feed, FeedReader

# SQL templates that map each data type to the (text, whole, fraction) value columns.
_VALUE_EXPRS_BY_TYPE = {
    "string": "{0}, bigint(NULL), double(NULL)",
    "bigint": "string(NULL), {0}, double({0})",
    "double": "string(NULL), bigint(NULL), {0}",
    "date": "string(NULL), bigint(unix_date({0})), double(NULL)",
    "timestamp": "string(NULL), unix_micros({0}), double(NULL)",
}


def profile_feeds(read_feed: FeedReader) -> DataFrame:
    """Compute null, distinct and top-value counts and min/max per feed, delivery and column.

    Each feed is read once, and all columns share one aggregation, so skewed values are partially
    aggregated before the shuffle. ``null_share_change`` is relative to the previous delivery.
    """
    group_cols = ["feed", "ingestion_date", "column_name"]
    is_null = "text IS NULL AND whole IS NULL AND fraction IS NULL"
    is_finite = "abs(fraction) < double('inf')"
    profiles = (
        union_all(_unpivot_columns(feed, read_feed(feed)) for feed in FEEDS)
        .groupBy(*group_cols, "text", "whole", "fraction")
        .count()
        .groupBy(*group_cols)
        .agg(
            expr("sum(count) AS row_count"),
            expr(f"sum(if({is_null}, count, 0)) AS null_rows"),
            expr(f"count_if(NOT ({is_null})) AS distinct_values"),
            expr(f"max(if({is_null}, 0, count)) AS top_value_rows"),
            expr(f"min(fraction) FILTER (WHERE {is_finite}) AS min_value"),
            expr(f"max(fraction) FILTER (WHERE {is_finite}) AS max_value"),
        )
    )
    null_share = col("null_rows") / col("row_count")
    window = Window.partitionBy("feed", "column_name").orderBy("ingestion_date")
    return profiles.withColumn(
        "null_share_change", null_share - lag(null_share).over(window)
    )


def _unpivot_columns(feed: Feed, df: DataFrame) -> DataFrame:
    stack_args = (
        f"'{name}', {_VALUE_EXPRS_BY_TYPE[data_type].format(name)}"
        for name, data_type in feed.columns.items()
    )
    return df.selectExpr(
        f"'{feed.table_name}' AS feed",
        "ingestion_date",
        f"stack({len(feed.columns)}, {', '.join(stack_args)}) AS (column_name, text, whole, fraction)",
    )
