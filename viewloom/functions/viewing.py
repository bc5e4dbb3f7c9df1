"""Business definitions shared by all models and reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from viewloom.functions import ColumnOrName, column

COMPLETION_THRESHOLD = 0.9
BINGE_EPISODES = 3

# Inclusive upper bound of each age band. Higher ages fall into OLDEST_BAND.
AGE_BANDS = {
    "under 3": 2,
    "3-5": 5,
    "6-8": 8,
    "9-12": 12,
    "13-17": 17,
    "18-24": 24,
    "25-34": 34,
    "35-44": 44,
    "45-54": 54,
}
OLDEST_BAND = "55+"

# Aggregate expressions over view events. Seconds are summed as doubles, which are exact up to 2^53
# and cannot overflow on a corrupt duration.
MEASURES = {
    "views": "count(*)",
    "unique_viewers": "count(DISTINCT user_id)",
    "hours": "coalesce(sum(double(watch_duration_seconds)), 0) / 3600",
    "avg_completion_rate": "avg(completion_rate)",
    "completed_views": "count_if(is_completed_view)",
    "completed_share": "avg(double(is_completed_view))",
}


def measures(*names: str) -> list[Column]:
    """Return the named ``MEASURES`` as aliased columns for use in ``agg``."""
    return [expr(f"{MEASURES[name]} AS {name}") for name in names]


def completion_rate(
    watch_seconds: ColumnOrName, duration_minutes: ColumnOrName
) -> Column:
    """Return the uncapped fraction of an episode watched, or 0 if its duration is null or <= 0."""
    minutes = column(duration_minutes)
    return when(minutes > 0, column(watch_seconds) / (minutes * 60.0)).otherwise(0.0)


def is_completed(rate: ColumnOrName, threshold: float = COMPLETION_THRESHOLD) -> Column:
    """Check whether a completion rate meets the threshold. Return false for a null rate."""
    return coalesce(column(rate) >= threshold, lit(False))


def age_band(age: ColumnOrName) -> Column:
    """Map an age to its reporting band. Return null for a null age."""
    age = column(age)
    band = when(age > max(AGE_BANDS.values()), OLDEST_BAND)
    for label, max_age in AGE_BANDS.items():
        band = band.when(age <= max_age, label)
    return band
