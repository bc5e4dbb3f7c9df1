"""Tests for the daily build's output tables, failure handling and retries."""

from datetime import date

import pytest

from tests.support import (
    TODAY,
    assert_same_rows,
    make_episode,
    make_mention,
    rows_of,
    run_sql,
    session,
    make_user,
    write_tables,
)
from viewloom.cli import main
from viewloom.definitions import sql_definition
from viewloom.plans import build
from viewloom.queries import discover_queries
from viewloom.storage.warehouse import Warehouse
from viewloom.workspace import open_models


def write_clean_tables(folder, **overrides):
    tables = {
        "raw_contents": [make_episode("e1")],
        "raw_users": [make_user("u1")],
        "raw_viewing_logs": [session("s1")],
        "raw_social_mentions": [make_mention("m1")],
    }
    return write_tables(folder, **tables | overrides)


@pytest.mark.parametrize("failures", [2, 3])
def test_failed_build_retries_twice_and_skips_completed_tables(
    spark, warehouse, tmp_path, monkeypatch, failures
):
    original_publish, attempts = warehouse.publish, []

    def flaky_publish(layer, name, df, **progress):
        attempts.append(name)
        if name == "dim_series" and attempts.count(name) <= failures:
            raise OSError("storage is away")
        return original_publish(layer, name, df, **progress)

    monkeypatch.setattr(warehouse, "publish", flaky_publish)
    models = open_models(spark, write_clean_tables(tmp_path / "in"))
    log = warehouse.run_log("build")
    if failures > build.MAX_RETRIES:
        with pytest.raises(OSError):
            build.build_tables(warehouse, models, log)
        assert log.status() == "failed"
    else:
        build.build_tables(warehouse, models, log)
        assert log.finished_steps() == set(build.TABLES)
    assert sorted(attempts) == sorted([*build.TABLES, "dim_series", "dim_series"])


def test_publish_after_tests_skips_publishing_when_data_tests_fail(
    spark, warehouse, tmp_path
):
    valid_dir = write_clean_tables(tmp_path / "good")
    invalid_dir = write_clean_tables(
        tmp_path / "bad", raw_users=[make_user("u1"), make_user("u2", age=200.0)]
    )
    for data_dir, expected_status in [
        (valid_dir, "succeeded"),
        (invalid_dir, "failed"),
    ]:
        log = warehouse.run_log("build")
        build.build_warehouse(
            warehouse, open_models(spark, data_dir), log, publish_after_tests=True
        )
        assert log.status() == expected_status
        assert rows_of(warehouse.table("marts", "dim_users").read(), "user_id") == [
            ("u1",)
        ]


def test_cli_runs_daily_pipeline_end_to_end(spark, tmp_path):
    data_dir = write_clean_tables(
        tmp_path / "in", raw_contents=[make_episode("e1", title='Deux\n"lignes", oui')]
    )
    lake_args = ["--env", "prod", "--lake", str(tmp_path / "lake")]
    warehouse_args = ["--env", "prod", "--warehouse", str(tmp_path / "warehouse")]
    run_args = [*warehouse_args, "--run-date", str(TODAY)]
    assert main(["land", *lake_args, "--data-dir", data_dir, "--gzip"]) == 0
    assert main(["load", *lake_args, *run_args]) == 0
    assert (
        main(
            ["load", *lake_args, *warehouse_args, "--run-date", str(date(2025, 12, 10))]
        )
        == 1
    )
    assert main(["stream", *lake_args, *warehouse_args]) == 0
    assert main(["live", "enriched_sessions", *lake_args, *run_args]) == 0
    assert main(["archive", *run_args, "--archive", str(tmp_path / "archive")]) == 0
    assert main(["reports", *run_args, "--only", "top_programmes"]) == 0
    assert [
        main([command, *run_args]) for command in ("freshness", "increment", "backfill")
    ] == [0, 0, 0]
    assert (
        main(["freshness", *warehouse_args, "--run-date", str(date(2025, 12, 1))]) == 1
    )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "prod")
    assert warehouse.table("audit", "all_test_results").read().count() == 165
    top_programmes_df = warehouse.table("kpis", "top_programmes").read()
    assert set(rows_of(top_programmes_df, "title")) == {('Deux\n"lignes", oui',)}
    output_tables = [
        ("live", "viewing_logs"),
        ("live", "enriched_sessions"),
        ("incremental", "users"),
        ("backfill", "fct_viewings_20251130"),
    ]
    assert [warehouse.table(*name).read().count() for name in output_tables] == [
        1,
        1,
        1,
        1,
    ]


def test_failed_data_test_returns_exit_code_one(spark, tmp_path):
    data_dir = write_clean_tables(
        tmp_path / "in", raw_users=[make_user("u1", country="XX")]
    )
    assert (
        main(
            [
                "build",
                "--data-dir",
                data_dir,
                "--warehouse",
                str(tmp_path / "warehouse"),
            ]
        )
        == 1
    )
