"""Tests for the scheduled daily job and user data erasure. All IDs and lines are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    sql_definition_rows,
    rows_of,
    run_sql,
    write_tables,
)
from viewloom.cli import main
from viewloom.definitions import sql_definition
from viewloom.plans import daily, erasure, queries
from viewloom.sources.dataset import Dataset
from viewloom.storage import files

READERS = (
    "read_contents_csv",
    "read_users_csv",
    "read_viewing_logs_json",
    "read_mentions_json",
)
CUTOFF_DATE = date(2025, 12, 4)
LEAVING = "0a0a0a0a-1111-2222-3333-444444444444"
STAYING = "0b0b0b0b-1111-2222-3333-444444444444"


def test_incomplete_delivery_skips_ingestion_and_reports_missing_feed(
    spark, lake, warehouse, messy_dir
):
    dataset = Dataset(spark, messy_dir)
    lines_df = dataset.table("feed_lines").filter("file_name != 'users.csv'")
    run = daily.run_day(
        lake, warehouse, CUTOFF_DATE, dataset.table("stop_words"), lines_df
    )
    (log,) = warehouse.runs("daily")
    assert (run.status, lake.dates(), log.status()) == ("feed_missing", [], "failed")
    assert log.events()[-1]["details"]["outcome"]["missing_feeds"] == ["users.csv"]


@pytest.fixture
def requests(spark):
    rows = [
        (f" {LEAVING}\t", None),
        (LEAVING, CUTOFF_DATE),
        (STAYING, date(2025, 12, 5)),
        (" ", None),
    ]
    return spark.createDataFrame(
        [*rows, (STAYING.upper(), None)], "user_id string, requested_on date"
    )


@pytest.fixture
def tables(spark, warehouse):
    user_rows = [
        (LEAVING, 1),
        (f"{LEAVING}\xa0", 2),
        (STAYING, 2),
        (STAYING, 2),
        ("", 2),
        (None, 2),
    ]
    overlapping_ids = STAYING[:-8] + LEAVING
    lines = [
        (f'{{"user_id": "{LEAVING}',),
        (overlapping_ids,),
        (STAYING,),
        (LEAVING.upper(),),
    ]
    partitioned_table = warehouse.table("live", "people", "day")
    quarantine_table = warehouse.table("quarantine", "lines")
    for _ in range(2):
        partitioned_table.replace(
            spark.createDataFrame(user_rows, "user_id string, day int"), batch=7
        )
    quarantine_table.replace(spark.createDataFrame(lines, "line_text string"))
    warehouse.publish("marts", "anonymous", spark.range(3))
    return partitioned_table, quarantine_table


def test_interrupted_erasure_completes_on_next_run(
    warehouse, requests, tables, fail_commit
):
    def run_erasure():
        return rows_of(
            erasure.erase_users(
                warehouse, requests, CUTOFF_DATE, "salt", warehouse.run_log("erase")
            )
        )

    partitioned_table, quarantine_table = tables
    with fail_commit(partitioned_table), pytest.raises(OSError):
        run_erasure()
    assert (partitioned_table.read().count(), quarantine_table.read().count()) == (6, 2)
    assert run_erasure() == [("lines", 2, 0, 2, 0), ("people", 6, 2, 4, 1)]
    assert (
        partitioned_table.read([2]).count(),
        partitioned_table.current().progress,
    ) == (4, {"batch": 7})

    paths = Path(warehouse.location.uri).rglob("*.parquet")
    stored_rows = [pq.ParquetFile(path).read().to_pylist() for path in paths]
    log = warehouse.runs("erase")[-1]
    assert LEAVING not in str(stored_rows) + json.dumps(log.events())
    assert log.status() == "succeeded"


def test_erasure_reports_versions_from_other_runs_without_deleting_them(
    warehouse, requests, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_made_in_this_run", set())
    requests.write.parquet(str(tmp_path / "requests"))
    (tmp_path / "salt").write_text("made up for the test")
    options = {"warehouse": tmp_path / "warehouse", "requests": tmp_path / "requests"}
    options |= {"salt-file": tmp_path / "salt", "run-date": CUTOFF_DATE}
    assert (
        main(["erase", *(f"--{name}={value}" for name, value in options.items())]) == 1
    )
    folders_to_purge = warehouse.runs("erase")[-1].events()[-1]["details"][
        "folders_to_purge"
    ]
    assert len(folders_to_purge) == 3 and all(
        Path(path).exists() for path in folders_to_purge
    )
    assert [table.read().count() for table in tables] == [4, 2]
