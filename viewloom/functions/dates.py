"""Calendar arithmetic in UTC, with weeks that start on Sunday."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    floor,
    get,
    inline,
    lit,
    month,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_add,
    try_multiply,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

from viewloom.functions import ColumnOrName, column

GRAINS = ("day", "week", "month")
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

_MICROS_AT_YEAR_10000 = 253_402_300_800 * MICROS_PER_SECOND


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp (0 to 23)."""
    return pmod(floor(unix_seconds(timestamp) / 3_600), lit(24))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3_600) * 3_600)


def midnight(date: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date).cast("long") * 86_400)


def add_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add seconds to a timestamp, returning null if the result is after the year 9999."""
    micros = try_add(
        unix_micros(timestamp), try_multiply(seconds, lit(MICROS_PER_SECOND))
    )
    return when(micros < _MICROS_AT_YEAR_10000, timestamp_micros(micros))


def period_start(date: ColumnOrName, grain: str) -> Column:
    """Truncate ``date`` to the start of its day, week or month."""
    match grain:
        case "day":
            return column(date)
        case "week":
            return date_sub(date, dayofweek(date) - 1)
        case "month":
            return trunc(date, "month")
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def explode_periods(date: ColumnOrName, all_time: bool = False) -> Column:
    """Generate a ``grain`` and ``period_start`` row for each period that contains ``date``."""
    starts = {grain: period_start(date, grain) for grain in GRAINS}
    if all_time:
        starts["all"] = lit(None).cast("date")
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return inline(array(*periods))


def date_spine(
    start_date: ColumnOrName, end_date: ColumnOrName, grain: str = "day"
) -> Column:
    """Return an array of period starts covering ``start_date`` to ``end_date``, inclusive."""
    step = expr(f"INTERVAL 1 {grain}")
    return sequence(
        period_start(start_date, grain), period_start(end_date, grain), step
    )


def date_key(date: ColumnOrName) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return year(date).cast("long") * 10_000 + month(date) * 100 + dayofmonth(date)


def week_number(date: ColumnOrName) -> Column:
    """Return the week of the year (0 to 53). Days before the first Sunday are in week 0."""
    return floor((dayofyear(date) - dayofweek(date) + 7) / 7)


def day_name(date: ColumnOrName) -> Column:
    """Return the English name of the weekday."""
    return get(lit(list(WEEKDAYS)), weekday(date))


def is_weekend(date: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return dayofweek(date).isin(1, 7)
