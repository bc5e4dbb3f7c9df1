"""Staging and base models that validate, trim, cast and deduplicate each feed."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lower, upper

from viewloom.functions.numbers import nearest_integer
from viewloom.functions.text import WHITE_SPACE, trim_space
from viewloom.operators.ranking import keep_first
from viewloom.operators.snapshots import (
    get_latest_delivery,
    get_latest_delivery_from_partitions,
)
from viewloom.sources.feeds import CONTENTS, MENTIONS, USERS, VIEWING_LOGS, Feed

# Spark treats NaN as greater than any number, so "> 0" alone would not filter it out.
WAS_WATCHED_CONDITION = (
    "watch_duration_seconds > 0 AND NOT isnan(watch_duration_seconds)"
)


@dataclass(frozen=True)
class CleaningRule:
    """A feed's validity filter, deduplication order and case normalisation settings."""

    usable: str
    decided_by: str
    latest_wins: bool = True
    lower_case: tuple[str, ...] = ()
    upper_case: tuple[str, ...] = ()


CLEANING_RULES = {
    CONTENTS: CleaningRule("content_id IS NOT NULL", decided_by="release_date"),
    USERS: CleaningRule(
        "user_id IS NOT NULL AND registration_date IS NOT NULL AND age IS NOT NULL",
        decided_by="registration_date",
        latest_wins=False,
        upper_case=("country",),
    ),
    VIEWING_LOGS: CleaningRule(
        f"session_id IS NOT NULL AND {WAS_WATCHED_CONDITION}",
        decided_by="start_timestamp",
        lower_case=("device_type", "os"),
    ),
    MENTIONS: CleaningRule(
        "mention_id IS NOT NULL AND mention_text IS NOT NULL "
        "AND content_title_mentioned IS NOT NULL",
        decided_by="publication_timestamp",
    ),
}


def build_staging_model(feed: Feed, raw: DataFrame) -> DataFrame:
    """Select the feed's declared columns and the ingestion date, without filtering rows."""
    return raw.selectExpr(*feed.columns, "date(ingestion_date) AS ingestion_date")


def build_base_model(
    feed: Feed,
    staged: DataFrame,
    partition_dates: Iterable[date] | None = None,
    deduplicate: Callable = keep_first,
) -> DataFrame:
    """Return the feed's latest delivery, cleaned and deduplicated by ID.

    Pass ``partition_dates`` to avoid scanning for the latest ingestion date.
    """
    delivery = (
        get_latest_delivery(staged)
        if partition_dates is None
        else get_latest_delivery_from_partitions(staged, partition_dates)
    )
    return clean_delivery(feed, delivery, deduplicate)


def clean_delivery(
    feed: Feed, delivery: DataFrame, deduplicate: Callable = keep_first
) -> DataFrame:
    """Clean one delivery and keep one row per ID. ``deduplicate`` is ``keep_first`` or a variant."""
    return deduplicate(
        clean_rows(feed, delivery), [feed.id_column], get_dedup_order(feed)
    )


def clean_each_delivery(feed: Feed, staged: DataFrame) -> DataFrame:
    """Clean all deliveries in one pass, deduplicating by ID and ``ingestion_date``."""
    dedup_keys = [feed.id_column, "ingestion_date"]
    return keep_first(clean_rows(feed, staged), dedup_keys, get_dedup_order(feed))


def clean_rows(feed: Feed, staged: DataFrame) -> DataFrame:
    """Drop invalid rows and clean values without deduplicating. Supports streaming DataFrames."""
    return staged.filter(CLEANING_RULES[feed].usable).select(
        *cleaned_columns(feed), "ingestion_date"
    )


@cache
def cleaned_columns(feed: Feed) -> tuple[Column, ...]:
    """Return column expressions that trim strings, normalise case and round doubles to integers."""
    exprs = {name: col(name) for name in feed.columns}
    exprs |= {name: trim_space(name) for name in feed.columns_of_type("string")}
    exprs |= {name: nearest_integer(name) for name in feed.columns_of_type("double")}
    exprs |= {name: lower(exprs[name]) for name in CLEANING_RULES[feed].lower_case}
    exprs |= {name: upper(exprs[name]) for name in CLEANING_RULES[feed].upper_case}
    return tuple(expr.alias(name) for name, expr in exprs.items())


def base_view_sql(feed: Feed, staging_view: str) -> str:
    """Return the view SQL equivalent to ``build_base_model``.

    Unlike a DataFrame, a view can be stored in a metastore.
    """
    rule, exprs = CLEANING_RULES[feed], {name: name for name in feed.columns}
    escaped_whitespace = "".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE)
    round_template = "if({0} < power(2, 63), try_cast(round({0}) AS bigint), NULL)"
    exprs |= {
        name: f"btrim({name}, '{escaped_whitespace}')"
        for name in feed.columns_of_type("string")
    }
    exprs |= {
        name: round_template.format(name) for name in feed.columns_of_type("double")
    }
    exprs |= {name: f"lower({exprs[name]})" for name in rule.lower_case}
    exprs |= {name: f"upper({exprs[name]})" for name in rule.upper_case}
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    return f"""
        WITH cleaned AS (
            SELECT {select_list}, ingestion_date
            FROM {staging_view}
            WHERE {rule.usable}
                AND ingestion_date = (SELECT max(ingestion_date) FROM {staging_view})
        ), numbered AS (
            SELECT *, row_number() OVER (
                PARTITION BY {feed.id_column} ORDER BY {", ".join(get_dedup_order(feed))}) AS position
            FROM cleaned
        )
        SELECT {", ".join(feed.columns)}, ingestion_date, current_timestamp() AS _loaded_at
        FROM numbered
        WHERE position = 1"""


def get_dedup_order(feed: Feed) -> list[str]:
    """Return the deduplication sort order, with the row to keep first.

    All remaining columns act as tie-breakers, so the result is deterministic.
    """
    rule = CLEANING_RULES[feed]
    primary_sort = f"{rule.decided_by} DESC" if rule.latest_wins else rule.decided_by
    tie_breakers = (
        name for name in feed.columns if name not in (feed.id_column, rule.decided_by)
    )
    return [f"{sort_key} NULLS LAST" for sort_key in (primary_sort, *tie_breakers)]


def with_loaded_at(df: DataFrame) -> DataFrame:
    """Add a ``_loaded_at`` column with the timestamp at which the query is evaluated."""
    return df.withColumn("_loaded_at", current_timestamp())
