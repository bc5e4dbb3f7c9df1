"""Tests for the modelling rules, using hand-written rows with easily verified results."""

import math
from datetime import date

import pytest

from tests.support import (
    at,
    collect_as_dict,
    make_episode,
    make_mention,
    rows_of,
    session,
    make_user,
    write_tables,
)
from viewloom.behaviour import concurrency
from viewloom.curation import privacy
from viewloom.workspace import open_models


@pytest.fixture
def models_of(spark, tmp_path):
    """Return a model factory that defaults to one user and three ten-minute episodes."""

    def build_models(*sessions, **tables):
        defaults = {
            "raw_users": [make_user("u1")],
            "raw_contents": [
                make_episode(f"e{number}", episode_number=number)
                for number in (1, 2, 3)
            ],
            "raw_viewing_logs": list(sessions),
        }
        return open_models(spark, write_tables(tmp_path, **defaults | tables))

    return build_models


def test_uses_latest_delivery_even_if_it_has_no_valid_rows(models_of):
    models = models_of(
        session("older", ingestion_date=date(2025, 11, 29)), session(None)
    )
    assert models.base_viewing_logs.isEmpty()


def test_watch_duration_is_validated_before_rounding(models_of):
    durations = {
        "tiny": 0.4,
        "half": 2.5,
        "huge": 1e19,
        "zero": 0.0,
        "nan": math.nan,
        "none": None,
    }
    logs_df = models_of(
        *(session(name, seconds=n) for name, n in durations.items())
    ).base_viewing_logs
    actual = collect_as_dict(logs_df, "session_id", "watch_duration_seconds")
    assert actual == {"tiny": 0, "half": 3, "huge": None}


def test_deduplication_keeps_latest_row_and_breaks_ties_by_smallest_cleaned_value(
    models_of,
):
    models = models_of(
        session("s1", None, device_type="a"),
        session("s1", "2025-10-01 10:00", device_type="a"),
        session("s1\t", device_type="Tv"),
        session(" s1", device_type=" pc"),
        session("s1", device_type=None),
        session("\xa0"),
    )
    assert collect_as_dict(models.base_viewing_logs, "session_id", "device_type") == {
        "s1": "pc",
        "": "pc",
    }


def test_view_is_completed_at_ninety_percent_or_more(models_of):
    contents = [make_episode("e1"), make_episode("no length", duration_minutes=0.0)]
    sessions = [session("short", seconds=539.0), session("enough", seconds=540.0)]
    models = models_of(
        *sessions, session("unknown", content_id="no length"), raw_contents=contents
    )
    completed = collect_as_dict(
        models.viewing_enriched, "session_id", "is_completed_view"
    )
    assert completed == {"short": False, "enough": True, "unknown": False}


def test_peak_concurrency_includes_sessions_from_previous_day(models_of):
    start_times = ["01 23:45", "01 23:55", "01 23:56", "02 00:05"]
    views_df = models_of(
        *(session(start, f"2025-11-{start}") for start in start_times)
    ).views
    assert rows_of(concurrency.peak_concurrency(views_df)) == [
        (date(2025, 11, 1), 3, 2, at("2025-11-01 23:56")),
        (date(2025, 11, 2), 1, 2, at("2025-11-02 00:00")),
    ]


def test_pseudonyms_vary_by_salt_and_salt_is_required(models_of):
    views_df = models_of(session("s1"), session("s2")).views
    export_dfs = [
        privacy.pseudonymised_viewings(views_df, salt) for salt in ("one", "other")
    ]
    first, second = (set(rows_of(df, "user_pseudonym")) for df in export_dfs)
    assert len(first) == 1 and first != second
    with pytest.raises(ValueError, match="salt"):
        privacy.pseudonymised_viewings(views_df, "")
