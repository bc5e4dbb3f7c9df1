"""Forecast daily viewing hours per genre as a linear trend times a weekday seasonality factor.

Views are first aggregated to one row per genre and day, so the fit runs on very few rows.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, try_divide

from viewloom.functions.viewing import measures
from viewloom.session import create_literal_df, materialise
from viewloom.sources.feeds import GENRES
from viewloom.storage.runs import RunLog

HORIZON_DAYS = 14
# Half-life of the exponential decay used to weight observations in the fit.
HALF_LIFE_DAYS = 21
# Added to the variance of the day offsets (in days squared) to shrink the slope of short histories.
SLOPE_SHRINKAGE = 50


def forecast_genre_hours(
    views: DataFrame, cut_off: date, run_log: RunLog, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily hours per genre from ``cut_off`` onwards, using only earlier data.

    Each row also includes the actual hours and a seasonal naive baseline that repeats the last
    week. The total absolute errors of the forecast and the baseline are logged.
    """
    day_offset = datediff("viewing_date", lit(cut_off)).alias("day")
    known_genre_views = views.filter(col("genre").isin(*GENRES))
    daily_hours = materialise(
        known_genre_views.groupBy("genre", day_offset).agg(*measures("hours"))
    )
    history = _build_weighted_history(daily_hours.filter("day < 0"))
    weekday_factors = _compute_weekday_factors(history)

    forecast_grid = [
        (genre, day, day % 7) for genre in GENRES for day in range(horizon_days)
    ]
    last_week = history.filter("day >= -7").selectExpr(
        "genre", "weekday", "hours AS baseline"
    )
    forecast = materialise(
        create_literal_df(
            views.sparkSession, forecast_grid, "genre string, day int, weekday int"
        )
        .join(daily_hours, ["genre", "day"], "left")
        .join(last_week, ["genre", "weekday"], "left")
        .join(weekday_factors, "weekday", "left")
        .join(_fit_trends(history.join(weekday_factors, "weekday")), "genre", "left")
        .selectExpr(
            "genre",
            f"date_add(DATE '{cut_off}', day) AS forecast_date",
            "coalesce(hours, 0) AS actual_hours",
            "coalesce(baseline, 0) AS baseline_hours",
            "greatest(level + slope * (day - centre), 0) * coalesce(factor, 1) AS forecast_hours",
        )
    )
    errors = forecast.selectExpr(
        "sum(abs(forecast_hours - actual_hours)) AS forecast_error",
        "sum(abs(baseline_hours - actual_hours)) AS baseline_error",
    )
    run_log.finish(True, **errors.first().asDict())
    return forecast


def _build_weighted_history(daily_hours: DataFrame) -> DataFrame:
    """Zero-fill missing genres on each observed day and add exponential decay weights.

    Days with no views at all are excluded. Dates years in the past, caused by an incorrect clock,
    get a negligible weight.
    """
    zero_rows = daily_hours.select(explode(lit(list(GENRES))), "day", lit(0.0))
    filled = (
        daily_hours.union(zero_rows)
        .groupBy("genre", "day")
        .agg(F.sum("hours").alias("hours"))
    )
    weight_sql = (
        f"pow(0.5, (max(day) OVER (PARTITION BY genre) - day) / {HALF_LIFE_DAYS})"
    )
    return filled.selectExpr("*", "pmod(day, 7) AS weekday", f"{weight_sql} AS weight")


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Compute each weekday's hours relative to the average, pooling genres to reduce noise."""
    weekday_means = history.groupBy("weekday").agg(
        F.expr(f"{_weighted_mean_sql('hours')} AS mean")
    )
    return weekday_means.selectExpr(
        "weekday", "try_divide(mean, avg(mean) OVER ()) AS factor"
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit a linear trend to each genre's weekday-adjusted hours using weighted least squares."""
    covariance_sql = f"{_weighted_mean_sql('day * adjusted')} - {_weighted_mean_sql('day')} * {_weighted_mean_sql('adjusted')}"
    variance_sql = (
        f"{_weighted_mean_sql('day * day')} - pow({_weighted_mean_sql('day')}, 2)"
    )
    return (
        history.filter("factor > 0")
        .withColumn("adjusted", try_divide("hours", "factor"))
        .groupBy("genre")
        .agg(
            F.expr(f"{_weighted_mean_sql('day')} AS centre"),
            F.expr(f"{_weighted_mean_sql('adjusted')} AS level"),
            F.expr(
                f"({covariance_sql}) / ({variance_sql} + {SLOPE_SHRINKAGE}) AS slope"
            ),
        )
    )


def _weighted_mean_sql(expr: str) -> str:
    return f"(sum(weight * {expr}) / sum(weight))"
