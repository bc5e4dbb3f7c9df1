"""Tests for incremental loads with reruns, out-of-order deliveries and failed commits."""

from datetime import date

import pytest

from tests.support import rows_of, session, make_user, write_tables
from viewloom.plans import incremental
from viewloom.sources.dataset import Dataset
from viewloom.sources.feeds import USERS, VIEWING_LOGS

FIRST, SECOND, THIRD = (date(2025, 11, day) for day in (10, 11, 12))


@pytest.fixture
def logs(spark, tmp_path):
    """Viewing logs whose second delivery corrects one session's date and adds a new session."""
    rows = [
        session("stays", "2025-11-01 10:00", ingestion_date=FIRST),
        session("moves", "2025-11-02 10:00", ingestion_date=FIRST),
        session("stays", "2025-11-01 10:00", ingestion_date=SECOND),
        session("moves", "2025-11-03 10:00", 100.0, ingestion_date=SECOND),
        session("late", "2025-11-03 11:00", 50.0, ingestion_date=SECOND),
    ]
    return Dataset(spark, write_tables(tmp_path / "in", raw_viewing_logs=rows)).read(
        VIEWING_LOGS
    )


def test_retrying_failed_append_does_not_duplicate_sessions(
    warehouse, logs, fail_commit
):
    table = incremental.append_new_sessions(warehouse, logs, FIRST)
    initial_files = set(table.read().inputFiles())
    with fail_commit(table), pytest.raises(OSError):
        incremental.append_new_sessions(warehouse, logs, SECOND)
    assert incremental.list_loaded_dates(table) == [FIRST]

    incremental.load_deliveries(incremental.append_new_sessions, warehouse, logs)
    stored_rows = rows_of(table.read(), "session_id", "ingestion_date")
    assert stored_rows == [("late", SECOND), ("moves", FIRST), ("stays", FIRST)]
    assert initial_files < set(table.read().inputFiles())


def test_upsert_does_not_overwrite_user_with_older_delivery(spark, warehouse, tmp_path):
    rows = [
        make_user("u1", country="BE", ingestion_date=FIRST),
        make_user("u1", country="CH", ingestion_date=SECOND),
        make_user("u1", country=None, ingestion_date=THIRD),
    ]
    users = Dataset(spark, write_tables(tmp_path / "in", raw_users=rows)).read(USERS)
    for day in (SECOND, THIRD, FIRST):
        table = incremental.upsert_users(warehouse, users, day)
    assert rows_of(table.read(), "country", "first_seen", "last_seen") == [
        (None, FIRST, THIRD)
    ]


def test_daily_totals_apply_corrections_to_affected_partitions_only(
    warehouse, logs, fail_commit
):
    totals = incremental.refresh_daily_totals(warehouse, logs, FIRST)
    unaffected_files = totals.read([date(2025, 11, 1)]).inputFiles()
    with fail_commit(totals), pytest.raises(OSError):
        incremental.refresh_daily_totals(warehouse, logs, SECOND)
    with pytest.raises(ValueError, match="interrupted"):
        incremental.refresh_daily_totals(warehouse, logs, THIRD)

    for day in (SECOND, SECOND, FIRST):
        incremental.refresh_daily_totals(warehouse, logs, day)
    expected = [(date(2025, 11, 1), "e1", 1, 600), (date(2025, 11, 3), "e1", 2, 150)]
    assert rows_of(totals.read()) == expected
    assert totals.read([date(2025, 11, 1)]).inputFiles() == unaffected_files


def test_daily_totals_reject_out_of_order_delivery(warehouse, logs):
    incremental.refresh_daily_totals(warehouse, logs, SECOND)
    with pytest.raises(ValueError, match="older"):
        incremental.refresh_daily_totals(warehouse, logs, FIRST)
