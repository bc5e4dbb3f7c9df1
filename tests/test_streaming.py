"""Tests for streaming crash recovery, late data and sources that advance at different rates."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    TODAY,
    assert_same_rows,
    at,
    rows_of,
    run_sql,
    session,
    make_user,
    write_tables,
)
from viewloom.definitions import sql_definition
from viewloom.sources.dataset import Dataset
from viewloom.sources.feeds import MENTIONS, USERS, VIEWING_LOGS
from viewloom.storage.files import Location
from viewloom.streaming import counters, ingest, jobs, summaries
from viewloom.streaming.replay import Replay
from viewloom.workspace import open_models


@pytest.fixture
def replay(spark, tmp_path):
    def make_replay(folder, waves, feed=VIEWING_LOGS):
        location = Location(spark, str(tmp_path / feed.name))
        return Replay(feed, Dataset(spark, folder).read(feed), location, waves)

    return make_replay


@pytest.fixture
def table(warehouse):
    return warehouse.table("live", "result", partition_by="week")


@pytest.mark.parametrize("job", [counters.hourly_audience, summaries.user_visits])
@pytest.mark.parametrize("after", [False, True], ids=["before commit", "after commit"])
def test_crash_recovery_is_exactly_once(
    messy_dir, replay, table, fail_commit, job, after
):
    logs = replay(messy_dir, waves=2)
    job(logs.stream(), table).awaitTermination()
    logs.release_next_wave()
    with fail_commit(table, after), pytest.raises(StreamingQueryException):
        job(logs.stream(), table).awaitTermination()
    logs.release_next_wave()
    job(logs.stream(), table).awaitTermination()
    expected = run_sql(messy_dir, sql_definition(f"stream_{job.__name__}"))
    assert_same_rows(table.read().drop("week"), expected)


def test_evicts_old_state_but_counts_row_at_max_allowed_lateness(
    tmp_path, replay, table
):
    rows = [
        session("winter", "2025-01-01 10:00", ingestion_date=date(2025, 1, 1)),
        session("wrong clock", "2030-01-01 10:00", ingestion_date=date(2025, 11, 29)),
        session("recent", "2025-11-29 23:59", ingestion_date=date(2025, 11, 29)),
        session("ninety days late", "2025-09-01 00:00"),
    ]
    logs = replay(write_tables(tmp_path / "in", raw_viewing_logs=rows), waves=3)
    for _ in range(3):
        logs.release_next_wave()
        query = counters.hourly_audience(logs.stream(), table)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsRemoved == 2
    expected_hours = ["2025-01-01 10:00", "2025-09-01 00:00", "2025-11-29 23:00"]
    assert rows_of(table.read(), "hour_start") == [
        (at(hour),) for hour in expected_hours
    ]


@pytest.fixture
def merge_sessions(spark, warehouse, messy_dir, tmp_path):
    """Return a helper that appends log rows matching a condition and runs the session upsert job."""
    models = open_models(spark, messy_dir)
    input_dir = str(tmp_path / "inbox")
    models.compute(*jobs.ENRICHED_SESSIONS.lookups)

    def read_stream(feed):
        return spark.readStream.schema(feed.schema).parquet(input_dir)

    def run_upsert(condition):
        models.stg_viewing_logs.filter(condition).write.mode("append").parquet(
            input_dir
        )
        jobs.ENRICHED_SESSIONS.start(warehouse, read_stream, models).awaitTermination()

    return run_upsert


def assert_all_sessions_stored(warehouse, folder):
    expected = run_sql(folder, sql_definition("stream_enriched_upsert"))
    assert_same_rows(
        jobs.ENRICHED_SESSIONS.read(warehouse).select(expected.column_names), expected
    )


@pytest.mark.parametrize("after", [False, True], ids=["before commit", "after commit"])
def test_older_delivery_does_not_overwrite_session_even_after_crash(
    warehouse, messy_dir, merge_sessions, fail_commit, after
):
    merge_sessions(f"ingestion_date = '{TODAY}' AND hash(os) % 2 = 0")
    table = jobs.ENRICHED_SESSIONS.table(warehouse)
    with fail_commit(table, after), pytest.raises(StreamingQueryException):
        merge_sessions("hash(os) % 2 != 0")
    merge_sessions("hash(os) % 2 = 0")
    assert_all_sessions_stored(warehouse, messy_dir)


def test_small_batch_writes_only_changes_and_compaction_scales_with_size(
    warehouse, messy_dir, merge_sessions, monkeypatch
):
    table = jobs.ENRICHED_SESSIONS.table(warehouse)
    merge_sessions("session_id < 's2'")
    original_files = set(table.read().inputFiles())
    merge_sessions("session_id IN ('s10', 's11', 's3')")
    assert original_files < set(table.read().inputFiles())
    assert rows_of(table.read_last_write(), "session_id") == [("s3",)]

    monkeypatch.setattr(ingest, "SESSIONS_PER_TASK", 25)
    merge_sessions("true")
    assert len(table.current().folders) == 1
    assert len(table.read().inputFiles()) >= table.read().count() / 25
    assert_all_sessions_stored(warehouse, messy_dir)


def assert_stream_catches_up(lake, warehouse, feed):
    ingest.ingest_files(lake, warehouse, feed).awaitTermination()
    records_table, quarantine_table = ingest.get_ingest_tables(warehouse, feed)
    assert_same_rows(records_table.read(), lake.read(feed))
    assert not records_table.read().isEmpty() and quarantine_table.read().isEmpty()


def test_file_with_old_modification_time_is_ingested(lake, warehouse):
    for name, file_times in [("new.json", None), ("late [1] 100%.json", (1, 1))]:
        path = Path(lake.delivery(TODAY, VIEWING_LOGS.file_name).uri, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f'{{"session_id": "{name}"}}\n')
        os.utime(path, file_times)
        assert_stream_catches_up(lake, warehouse, VIEWING_LOGS)


def test_redelivery_replaces_previously_ingested_rows(
    spark, lake, warehouse, messy_dir
):
    logs_df = Dataset(spark, messy_dir).read(VIEWING_LOGS)
    for delivery_df in (
        logs_df,
        logs_df.filter(f"ingestion_date = '{TODAY}' AND os = 'ios'"),
    ):
        lake.land(VIEWING_LOGS, delivery_df)
        assert_stream_catches_up(lake, warehouse, VIEWING_LOGS)


def test_multiline_csv_records_are_ingested_intact(spark, lake, warehouse, tmp_path):
    folder = write_tables(
        tmp_path / "in", raw_users=[make_user("u1", country="F\nR"), make_user('"\r\n')]
    )
    lake.land(USERS, Dataset(spark, folder).read(USERS))
    assert_stream_catches_up(lake, warehouse, USERS)


def test_late_rows_merge_visits_and_extend_multi_week_visit(tmp_path, replay, table):
    first_date = date(2025, 11, 29)
    second_date = TODAY
    continuous_sessions = [
        session(
            f"{day}-{hour}-{minute}",
            f"2025-11-{day:02} {hour:02}:{minute}",
            user_id="guest",
        )
        for day in range(1, 29)
        for hour in range(24)
        for minute in ("00", "30")
    ]
    isolated_sessions = [
        session(name, f"2025-11-28 {hour}:00")
        for name, hour in zip("abc", (10, 11, 12))
    ]
    late_sessions = [
        session("bridge", "2025-11-28 10:30"),
        session("on", "2025-11-29 00:10", user_id="guest"),
    ]
    rows = [
        row | {"ingestion_date": first_date}
        for row in continuous_sessions + isolated_sessions
    ]
    rows += [row | {"ingestion_date": second_date} for row in late_sessions]
    logs = replay(write_tables(tmp_path / "in", raw_viewing_logs=rows), waves=2)
    for _ in range(2):
        logs.release_next_wave()
        summaries.user_visits(logs.stream(), table).awaitTermination()
    assert rows_of(
        table.read(), "user_id", "first_start", "last_start", "sessions"
    ) == [
        (
            "guest",
            at("2025-11-01 00:00"),
            at("2025-11-29 00:10"),
            len(continuous_sessions) + 1,
        ),
        ("u1", at("2025-11-28 10:00"), at("2025-11-28 11:00"), 3),
        ("u1", at("2025-11-28 12:00"), at("2025-11-28 12:00"), 1),
    ]


def test_lagging_stream_rows_are_not_dropped_when_other_stream_advances(
    tmp_path, replay, table
):
    posts = [
        {
            "mention_id": f"m{month}",
            "content_id": "e1",
            "ingestion_date": date(2027, month, 1),
        }
        | {"publication_timestamp": at(f"2027-0{month}-01 00:00")}
        for month in (1, 2, 3)
    ]
    sessions = [
        session("oldest", "2025-09-01 00:00"),
        session("too old", "2025-08-31 23:59"),
    ]
    folder = write_tables(
        tmp_path / "in", raw_social_mentions=posts, raw_viewing_logs=sessions
    )
    logs = replay(folder, 1)
    mentions = replay(folder, 3, MENTIONS)
    for source in (mentions, mentions, mentions, logs):
        source.release_next_wave()
        summaries.buzz_and_views(
            logs.stream(), mentions.stream(), table
        ).awaitTermination()
    assert rows_of(table.read().filter("sessions > 0"), "event_date") == [
        (date(2025, 9, 1),)
    ]


def test_running_stream_quarantines_each_malformed_line_once(
    lake, warehouse, fail_commit
):
    records_table, quarantine_table = ingest.get_ingest_tables(warehouse, VIEWING_LOGS)

    def write_delivery(day):
        # The second line is intentionally truncated.
        path = Path(lake.delivery(day, VIEWING_LOGS.file_name).uri)
        path.parent.mkdir(parents=True)
        path.with_suffix(".tmp").write_text('{"session_id": "s1"}\n{"session_id": "s\n')
        path.with_suffix(".tmp").rename(path)

    ingest.ingest_files(lake, warehouse, VIEWING_LOGS).awaitTermination()
    write_delivery(date(2025, 11, 29))
    with fail_commit(records_table), pytest.raises(StreamingQueryException):
        ingest.ingest_files(lake, warehouse, VIEWING_LOGS).awaitTermination()
    query = ingest.ingest_files(lake, warehouse, VIEWING_LOGS, every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_delivery(TODAY)
        query.processAllAvailable()
    finally:
        query.stop()
    expected_dates = [(date(2025, 11, 29),), (TODAY,)]
    assert rows_of(records_table.read(), "ingestion_date") == expected_dates
    assert rows_of(quarantine_table.read(), "ingestion_date") == expected_dates
