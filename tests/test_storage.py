"""Tests for atomic table commits, environment isolation and run logging."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import rows_of
from viewloom.session import get_shared_folder, apply_runtime_settings
from viewloom.storage.warehouse import Warehouse


def test_failed_write_preserves_previous_version(spark, warehouse):
    table = warehouse.table("marts", "numbers")
    table.replace(spark.range(3), step=1)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
            step=2,
        )
    assert table.read().count() == 3
    assert table.current().progress == {"step": 1}


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, warehouse):
    snapshot_df = warehouse.publish("marts", "numbers", spark.range(3))
    warehouse.publish("marts", "numbers", snapshot_df.filter("id > 0"))
    assert snapshot_df.count() == 3
    assert spark.table("dev_marts__numbers").count() == 2
    (superseded_path,) = warehouse.table("marts", "numbers").superseded_paths()
    assert spark.read.parquet(superseded_path).count() == 3


def test_partition_overwrite_replaces_or_clears_only_listed_partitions(
    spark, warehouse
):
    table = warehouse.table("marts", "numbers", partition_by="part")
    table.replace(spark.range(3).selectExpr("id AS part", "'old' AS value"))
    original_files = table.read([0]).inputFiles()
    table.replace_partitions(spark.sql("SELECT 1L AS part, 'new' AS value"), [1, 2])
    assert rows_of(table.read()) == [(0, "old"), (1, "new")]
    assert table.read([0]).inputFiles() == original_files
    assert rows_of(table.read_last_write()) == [(1, "new")]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_progress(
    spark, warehouse
):
    table = warehouse.table("live", "numbers", partition_by="part")
    for batch_id, partition in enumerate([0, 1, 1, 1, 1]):
        table.append(
            spark.sql(f"SELECT {partition} AS part, {batch_id} AS value"),
            batch=batch_id,
        )
    rows_before = rows_of(table.read())
    table.compact(most_writes=3)
    assert rows_of(table.read()) == rows_before
    assert len(table.read().inputFiles()) == 2
    assert (table.current().number, table.current().progress) == (6, {"batch": 4})


def test_concurrent_writer_cannot_overwrite_commit(spark, warehouse):
    table = warehouse.table("marts", "numbers")
    stale_draft = table.draft(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(OSError):
        table.commit(stale_draft)
    assert table.read().count() == 2


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("marts", "nothing").read()


def test_environments_are_isolated_and_unknown_ones_are_rejected(spark, tmp_path):
    dev, prod = (Warehouse(spark, str(tmp_path), env) for env in ("dev", "prod"))
    dev.publish("marts", "numbers", spark.range(1))
    assert not prod.table("marts", "numbers").exists()
    with pytest.raises(ValueError, match="environment"):
        Warehouse(spark, str(tmp_path), "staging")


def test_each_publish_updates_metastore(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "prod", use_catalog=True)
    for num_rows in (2, 5):
        warehouse.publish("marts", "numbers", spark.range(num_rows))
        assert spark.newSession().table("prod_marts.numbers").count() == num_rows


def test_run_log_can_be_reopened_by_id(warehouse):
    log = warehouse.run_log("build", "monday")
    log.record("dim_users")
    log.record("dim_date", "failed")
    reopened = warehouse.run_log("build", "monday")
    assert (reopened.finished_steps(), reopened.status()) == ({"dim_users"}, None)
    log.finish(False)
    assert [run.status() for run in warehouse.runs("build")] == ["failed"]


def test_shared_folder_comes_from_session_config(spark):
    assert Path(get_shared_folder(spark)).name == "shared"


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_runtime_settings_preserve_user_overrides(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1m")
    assert (
        apply_runtime_settings(new_session).conf.get(
            "spark.sql.adaptive.autoBroadcastJoinThreshold"
        )
        == "1m"
    )
    assert new_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert (
        new_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    )


def test_runtime_settings_do_not_reenable_broadcast_joins(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        apply_runtime_settings(new_session).conf.get(
            "spark.sql.adaptive.autoBroadcastJoinThreshold", None
        )
        is None
    )
