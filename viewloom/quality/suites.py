"""Test suite definitions for each layer, and the job that runs them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from viewloom.quality.rules import (
    TEST_KEY,
    Rule,
    Suite,
    accepted_range,
    accepted_values,
    count_failures,
    not_null,
    positive_values,
    relationships,
    unique,
)
from viewloom.sources import feeds
from viewloom.storage.runs import RunLog
from viewloom.storage.warehouse import Warehouse

_AGE_RULE = accepted_range("age", 13, 70)
_GENRE_RULE = accepted_values("genre", feeds.GENRES)
_PLATFORM_RULE = accepted_values("platform", feeds.PLATFORMS)
_SUBSCRIPTION_RULE = accepted_values("subscription_type", feeds.SUBSCRIPTION_TYPES)
_VIEW_METRIC_RULES = [
    *not_null("view_duration_minutes", "completion_rate", "is_completed_view"),
    *not_null("start_timestamp", "end_timestamp"),
    accepted_range("completion_rate", 0, 1),
]


def _not_null_and_unique_id_rules(feed: feeds.Feed) -> list[Rule]:
    return not_null(*feed.columns) + unique(feed.id_column)


def _keys(*columns: str) -> list[Rule]:
    return not_null(*columns) + unique(*columns)


def _foreign_key_rules(column: str, dimension: str) -> list[Rule]:
    return [
        *not_null(column),
        relationships(column, dimension, column.replace("_fk", "_sk")),
    ]


STAGING_SUITE: Suite = {
    "stg_contents": [
        *_not_null_and_unique_id_rules(feeds.CONTENTS),
        _GENRE_RULE,
        accepted_values("target_age_group", feeds.TARGET_AGE_GROUPS),
        accepted_values("production_type", feeds.PRODUCTION_TYPES),
    ],
    "stg_users": [
        *_not_null_and_unique_id_rules(feeds.USERS),
        _AGE_RULE,
        _SUBSCRIPTION_RULE,
        accepted_values("country", feeds.COUNTRIES),
    ],
    "stg_viewing_logs": [
        *_not_null_and_unique_id_rules(feeds.VIEWING_LOGS),
        positive_values("watch_duration_seconds"),
        relationships("user_id", "stg_users", "user_id"),
        relationships("content_id", "stg_contents", "content_id"),
    ],
    "stg_social_mentions": [
        *_not_null_and_unique_id_rules(feeds.MENTIONS),
        _PLATFORM_RULE,
    ],
}

BASE_SUITE: Suite = {
    "base_contents": [*_not_null_and_unique_id_rules(feeds.CONTENTS), _GENRE_RULE],
    "base_users": [
        *_not_null_and_unique_id_rules(feeds.USERS),
        _AGE_RULE,
        _SUBSCRIPTION_RULE,
    ],
    "base_viewing_logs": [
        *_not_null_and_unique_id_rules(feeds.VIEWING_LOGS),
        relationships("user_id", "base_users", "user_id"),
        relationships("content_id", "base_contents", "content_id"),
    ],
    "base_social_media": [
        *_not_null_and_unique_id_rules(feeds.MENTIONS),
        _PLATFORM_RULE,
    ],
    "viewing_enriched": [
        *not_null(
            "session_id", "user_id", "content_id", "viewing_date", "device_type", "os"
        ),
        *not_null("watch_duration_seconds", "total_duration_minutes"),
        *_VIEW_METRIC_RULES,
    ],
}

MARTS_SUITE: Suite = {
    "dim_users": [
        *_keys("user_sk", "user_id"),
        *not_null("country", "age", "days_since_registration"),
    ],
    "dim_content": [
        *_keys("content_sk", "content_id"),
        *not_null(
            "title", "season_number", "episode_number", "release_date", "release_year"
        ),
        *not_null("duration_minutes", "production_cost_euros"),
    ],
    "dim_series": [
        *_keys("series_sk"),
        *not_null("series_name", "genre", "target_age_group"),
        *not_null("first_release_year", "total_seasons", "total_episodes"),
        _GENRE_RULE,
    ],
    "dim_devices": [*_keys("device_sk"), *not_null("device_type", "os")],
    "dim_date": [
        *_keys("date_sk", "full_date"),
        *not_null(
            "year", "quarter", "month", "week_number", "day_of_week", "is_weekend"
        ),
        accepted_range("quarter", 1, 4),
        accepted_range("month", 1, 12),
    ],
    "fct_viewings": [
        *_keys("viewing_sk"),
        *_foreign_key_rules("user_fk", "dim_users"),
        *_foreign_key_rules("content_fk", "dim_content"),
        *_foreign_key_rules("series_fk", "dim_series"),
        *_foreign_key_rules("date_fk", "dim_date"),
        *_foreign_key_rules("device_fk", "dim_devices"),
        *_VIEW_METRIC_RULES,
    ],
}

SUITES: dict[str, Suite] = {
    "staging": STAGING_SUITE,
    "base": BASE_SUITE,
    "marts": MARTS_SUITE,
    "all": {**STAGING_SUITE, **BASE_SUITE, **MARTS_SUITE},
}


def run_suite(
    warehouse: Warehouse,
    models: Mapping[str, DataFrame],
    suite_name: str,
    log: RunLog | None = None,
) -> DataFrame:
    """Run every test in a suite and store the results in the ``audit`` layer.

    Test failures do not raise: the run is logged as failed, and the results are still returned.
    """
    failure_counts = count_failures(models, SUITES[suite_name])
    results = warehouse.publish("audit", f"{suite_name}_test_results", failure_counts)
    failed_tests = sorted(
        ".".join(test) for test in results.filter("NOT passed")[TEST_KEY].collect()
    )
    (log or warehouse.run_log(f"{suite_name}_tests")).finish(
        not failed_tests, failed_tests=failed_tests
    )
    return results
