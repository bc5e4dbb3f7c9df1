"""Approximate audience metrics computed from mergeable, size-bounded sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from viewloom.functions.dates import explode_periods
from viewloom.functions.viewing import measures

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error under 1%.
HLL_LG_CONFIG_K = 14
ROLLING_DAYS = (1, 7, 28)
QUANTILES = {"p10_seconds": 0.1, "p50_seconds": 0.5, "p90_seconds": 0.9}
# The maximum relative rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def build_daily_sketches(views: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact view count and an HLL sketch of viewers per ``group_col`` value and day."""
    # Hash the ids because HLL sketches ignore empty strings, and a blank id counts as a viewer.
    sketch = hll_sketch_agg(xxhash64("user_id"), HLL_LG_CONFIG_K).alias("viewers")
    return views.groupBy(group_col, "viewing_date").agg(*measures("views"), sketch)


def estimate_reach_by_period(sketches: DataFrame, group_col: str) -> DataFrame:
    """Roll up daily sketches into views and estimated viewers per day, week, month and all time."""
    return (
        sketches.select("*", explode_periods("viewing_date", all_time=True))
        .groupBy(group_col, "grain", "period_start")
        .agg(
            F.sum("views").alias("views"),
            _estimate_distinct_count(col("viewers")).alias("approx_viewers"),
        )
    )


def estimate_rolling_active_users(sketches: DataFrame, group_col: str) -> DataFrame:
    """Estimate distinct viewers over the ``ROLLING_DAYS`` windows ending on each day with views."""
    days_ago = col("days_ago")
    active_user_cols = [
        _estimate_distinct_count(when(days_ago < days, col("viewers"))).alias(
            f"active_{days}d"
        )
        for days in ROLLING_DAYS
    ]
    return (
        sketches.withColumn(
            "days_ago", expr(f"explode(sequence(0, {max(ROLLING_DAYS) - 1}))")
        )
        .groupBy(group_col, date_add("viewing_date", days_ago).alias("viewing_date"))
        .agg(expr("sum(views) FILTER (WHERE days_ago = 0) AS views"), *active_user_cols)
        .filter("views IS NOT NULL")
    )


def estimate_watch_time_quantiles(views: DataFrame) -> DataFrame:
    """Compute the view count and approximate watch time ``QUANTILES`` for each episode."""
    probabilities = list(QUANTILES.values())
    quantiles = percentile_approx(
        "watch_duration_seconds", probabilities, QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return views.groupBy("content_id").agg(*measures("views"), *quantile_cols)


def _estimate_distinct_count(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
