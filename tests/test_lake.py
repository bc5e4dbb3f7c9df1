"""Landing, archiving and ingesting files. The damaged lines are made up for the tests."""

import csv
import gzip
import json
import random
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    TODAY,
    assert_same_rows,
    rows_of,
    run_sql,
    session,
    make_user,
    write_tables,
)
from viewloom.cli import main
from viewloom.plans import ingest, landing, queries
from viewloom.sources.dataset import Dataset
from viewloom.sources.feeds import FEEDS, MENTIONS, USERS, VIEWING_LOGS
from viewloom.sources.lake import Lake

YESTERDAY = date(2025, 11, 29)


def deliver_file(lake, day, file_name, text):
    """Write a single file to the lake to simulate a delivery from an upstream system."""
    path = Path(lake.delivery(day, file_name).uri)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def part_files(lake, day, feed):
    return sorted(Path(lake.delivery(day, feed.file_name).uri).glob("part-*"))


def stored_bytes(lake):
    return sum(path.stat().st_size for path in Path(lake.location.uri).rglob("part-*"))


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_landing_preserves_all_rows(spark, lake, messy_dir, compression):
    read_feed = Dataset(spark, messy_dir).read
    landing.land_feeds(lake, read_feed, compression)
    for feed in FEEDS:
        assert_same_rows(lake.read(feed), read_feed(feed))


def test_csv_round_trips_special_characters_in_spark_and_python(spark, lake, tmp_path):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices('a,"\\ \n\r\t#é🎉\ufeff', k=rng.randint(0, 5)))
        for _ in range(900)
    ]
    rows = [
        make_user(uid, subscription_type=tier)
        for uid, tier in zip(texts, reversed(texts))
    ]
    source_df = Dataset(spark, write_tables(tmp_path / "in", raw_users=rows)).read(
        USERS
    )
    lake.land(USERS, source_df)
    assert_same_rows(lake.read(USERS), source_df)
    (path,) = part_files(lake, TODAY, USERS)
    with path.open(newline="", encoding="utf-8") as file:
        assert [row["user_id"] for row in csv.DictReader(file)] == texts


def test_json_lines_preserve_unicode_and_omit_partition_column(spark, lake, tmp_path):
    logs = [session("s1", "2025-11-01 10:00:00.000001", device_type="télé 📺")]
    read_feed = Dataset(
        spark, write_tables(tmp_path / "in", raw_viewing_logs=logs)
    ).read
    lake.land(VIEWING_LOGS, read_feed(VIEWING_LOGS), "gzip")
    (path,) = part_files(lake, TODAY, VIEWING_LOGS)
    line = gzip.decompress(path.read_bytes()).decode()
    assert "télé 📺" in line and "2025-11-01T10:00:00.000001Z" in line
    assert list(json.loads(line)) == list(VIEWING_LOGS.columns)


def test_relanding_overwrites_one_delivery_and_warns_of_missing_feeds(
    spark, lake, tmp_path, caplog
):
    users = [make_user("old", ingestion_date=YESTERDAY), make_user("first")]
    first_dir = write_tables(
        tmp_path / "first", raw_users=users, raw_viewing_logs=[session("s1")]
    )
    landing.land_feeds(lake, Dataset(spark, first_dir).read)
    unaffected_files = part_files(lake, YESTERDAY, USERS) + part_files(
        lake, TODAY, VIEWING_LOGS
    )
    second_dir = write_tables(tmp_path / "second", raw_users=[make_user("second")])
    landing.land_feeds(lake, Dataset(spark, second_dir).read)
    assert rows_of(lake.read(USERS), "user_id") == [("old",), ("second",)]
    assert all(path.exists() for path in unaffected_files)
    assert "2025-11-30 lack contents.csv, social_media_mentions.json" in caplog.text


def test_json_feeds_are_gzipped_by_default_with_same_content(
    spark, lake, messy_dir, tmp_path
):
    read_feed = Dataset(spark, messy_dir).read
    plain_lake = Lake(spark, str(tmp_path / "plain"), "dev")
    dates = landing.land_feeds(lake, read_feed)
    assert dates == landing.land_feeds(plain_lake, read_feed, "none") and all(
        dates.values()
    )
    for feed, days in dates.items():
        decompress = gzip.decompress if feed.file_format == "json" else bytes
        for day in days:
            actual = [
                decompress(path.read_bytes()) for path in part_files(lake, day, feed)
            ]
            assert actual == [
                path.read_bytes() for path in part_files(plain_lake, day, feed)
            ]


def test_two_gzip_landings_are_smaller_than_one_uncompressed(
    spark, lake, tmp_path, monkeypatch
):
    logs = [session(f"s{n}") for n in range(500)]
    monkeypatch.setattr(queries, "new_lake", lambda spark, env: lake)
    manifest = queries.land_daily_feeds(
        spark, write_tables(tmp_path / "in", raw_viewing_logs=logs)
    )
    (current_file,) = part_files(lake, TODAY, VIEWING_LOGS)
    (replaced_file,) = Path((lake.location / "replaced").uri).rglob("part-*")
    assert replaced_file.read_bytes() == current_file.read_bytes()
    assert rows_of(manifest, "row_count", "size_bytes") == [
        (500, current_file.stat().st_size)
    ]
    plain_lake = Lake(spark, str(tmp_path / "plain"), "dev")
    plain_lake.land(VIEWING_LOGS, lake.read(VIEWING_LOGS), "none")
    assert stored_bytes(lake) < stored_bytes(plain_lake)


def test_compressed_delivery_overwrites_uncompressed_and_keeps_older_dates(
    spark, lake, tmp_path
):
    logs = [session("old", ingestion_date=YESTERDAY), session("first")]
    first_dir = write_tables(tmp_path / "first", raw_viewing_logs=logs)
    landing.land_feeds(lake, Dataset(spark, first_dir).read, "none")
    second_dir = write_tables(tmp_path / "second", raw_viewing_logs=[session("second")])
    landing.land_feeds(lake, Dataset(spark, second_dir).read)
    parts = part_files(lake, YESTERDAY, VIEWING_LOGS) + part_files(
        lake, TODAY, VIEWING_LOGS
    )
    assert [path.suffix for path in parts] == [".json", ".gz"]
    assert rows_of(lake.read(VIEWING_LOGS), "session_id") == [("old",), ("second",)]


@pytest.mark.parametrize(
    ("flags", "suffixes"),
    [
        ([], [".csv", ".gz"]),
        (["--gzip"], [".gz", ".gz"]),
        (["--no-gzip"], [".csv", ".json"]),
    ],
)
def test_land_command_respects_compression_flags(lake, tmp_path, flags, suffixes):
    data_dir = write_tables(
        tmp_path / "in", raw_users=[make_user("u1")], raw_viewing_logs=[session("s1")]
    )
    assert (
        main(["land", "--lake", str(tmp_path / "lake"), "--data-dir", data_dir, *flags])
        == 0
    )
    parts = part_files(lake, TODAY, USERS) + part_files(lake, TODAY, VIEWING_LOGS)
    assert [path.suffix for path in parts] == suffixes


def test_manifest_counts_match_source(spark, messy_dir):
    manifest = queries.land_daily_feeds(spark, messy_dir)
    expected_sql = " UNION ALL ".join(
        f"""SELECT ingestion_date, '{feed.file_name}' AS file_name, count(*) AS row_count,
                count(DISTINCT nullif({feed.id_column}, '')) AS distinct_ids
            FROM {feed.table_name} GROUP BY 1"""
        for feed in FEEDS
    )
    assert_same_rows(manifest.drop("size_bytes"), run_sql(messy_dir, expected_sql))
    assert min(rows_of(manifest, "size_bytes")) > (0,)


def test_archive_summary_matches_source_statistics(spark, messy_dir):
    summary = queries.archive_feeds_compressed(spark, messy_dir)
    expected_sql = " UNION ALL ".join(
        f"""SELECT '{feed.table_name}' AS feed, ingestion_date, count(*) AS row_count,
                count(DISTINCT t) AS distinct_rows,
                sum(strlen(concat({", ".join(feed.columns_of_type("string"))})))::BIGINT
                    AS text_bytes,
                min({ts_col}) AS first_time, max({ts_col}) AS last_time
            FROM {feed.table_name} AS t GROUP BY 2"""
        for feed, ts_col in [
            (VIEWING_LOGS, "start_timestamp"),
            (MENTIONS, "publication_timestamp"),
        ]
    )
    assert_same_rows(summary.drop("compressed_bytes"), run_sql(messy_dir, expected_sql))
    assert min(rows_of(summary, "compressed_bytes")) > (0,)


def test_archive_fails_if_duplicate_row_is_dropped(spark, lake, tmp_path, monkeypatch):
    folder = write_tables(tmp_path / "in", raw_viewing_logs=[session("s1")] * 2)
    land = lake.land
    monkeypatch.setattr(
        lake, "land", lambda feed, df, **kwargs: land(feed, df.distinct(), **kwargs)
    )
    with pytest.raises(
        landing.ArchiveMismatchError, match="raw_viewing_logs of 2025-11-30"
    ):
        landing.archive_feeds(lake, Dataset(spark, folder).read, [VIEWING_LOGS])


def test_malformed_lines_are_quarantined_with_date_and_raw_text(lake, warehouse):
    lines = [
        "\ufeff" + USERS.header,
        "u1,,FR,12,Gratuit",
        "",
        '"u2,,',
        "u3,,,,",
        USERS.header,
    ]
    deliver_file(lake, TODAY, "users.csv", "\r\n".join(lines))
    deliver_file(lake, TODAY, "users.csv.tmp", "stray,,,,")
    valid_df = ingest.ingest_feed(lake, warehouse, USERS)
    assert set(rows_of(valid_df, "user_id", "subscription_type")) == {
        ("u1", "Gratuit"),
        ("u3", None),
    }
    quarantined_df = ingest.quarantine_table(warehouse, USERS).read()
    assert rows_of(quarantined_df, "ingestion_date", "line_text") == [
        (TODAY, '"u2,,'),
        (TODAY, USERS.header),
    ]


@pytest.mark.parametrize("first", ['"user_id","registration_date"', "u0,,,,", ""])
def test_csv_scan_skips_only_first_line_regardless_of_content(lake, set_conf, first):
    set_conf("spark.sql.files.maxPartitionBytes", "200")
    deliver_file(
        lake, TODAY, "users.csv", "\n".join([first, *(f"u{n},,,," for n in range(60))])
    )
    assert rows_of(lake.scan(USERS), "user_id") == sorted((f"u{n}",) for n in range(60))


def test_ingestion_reads_only_new_and_replaced_deliveries(lake, warehouse):
    table = ingest.raw_table(warehouse, USERS)
    deliver_file(lake, YESTERDAY, "users.csv", f"{USERS.header}\nu1,,,,")
    deliver_file(lake, TODAY, "users.csv", f"{USERS.header}\nu2,,,,\nbroken")
    ingest.ingest_feed(lake, warehouse, USERS)
    unaffected_files = table.read([YESTERDAY]).inputFiles()
    ingest.ingest_feed(lake, warehouse, USERS)
    assert table.current().number == 1

    deliver_file(lake, TODAY, "users.csv", f"{USERS.header}\nu3,,,,")
    assert rows_of(ingest.ingest_feed(lake, warehouse, USERS), "user_id") == [
        ("u1",),
        ("u3",),
    ]
    assert table.read([YESTERDAY]).inputFiles() == unaffected_files
    assert ingest.quarantine_table(warehouse, USERS).read().isEmpty()


def test_large_file_is_split_into_part_files_with_headers(spark, lake):
    lines = spark.range(1, 120_001).selectExpr(
        f"DATE '{TODAY}' AS ingestion_date",
        "'users.csv' AS file_name",
        "1L AS file_id",
        "id AS line_no",
        "concat('u', id, ',,,,') AS line_text",
    )
    lake.land_lines(lines)
    parts = [
        path.read_text("utf-8-sig").splitlines()
        for path in part_files(lake, TODAY, USERS)
    ]
    assert [part[0] for part in parts] == [USERS.header] * 3
    assert lake.read(USERS).count() == 119_999


def test_register_sources_is_idempotent_and_filters_by_date(spark, lake, tmp_path):
    for day in (YESTERDAY, TODAY):
        deliver_file(lake, day, "users.csv", f"{USERS.header}\nu1,,,,")
    for dates, expected in [(None, 2), (None, 2), ([TODAY, date(2020, 1, 1)], 1)]:
        ingest.register_sources(spark, str(tmp_path / "lake"), "dev", dates)
        assert spark.table("dev_staging__stg_users").count() == expected
        assert len(spark.table("dev_raw__raw_users").inputFiles()) == expected
    assert spark.table("dev_raw__raw_contents").isEmpty()


def test_register_sources_skips_unknown_environment(spark, tmp_path, caplog):
    assert ingest.register_sources(spark, str(tmp_path), "sandbox") == []
    assert "'sandbox'" in caplog.text
    assert not spark.catalog.listTables(pattern="sandbox*")
