"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import get_executed_plan, rows_of
from viewloom.curation.catalogue import episodes_by_series_key
from viewloom.models import base, dimensions, enriched, facts
from viewloom.models.queries import fct_viewings
from viewloom.operators.joins import null_safe_anti_join
from viewloom.operators.snapshots import get_latest_delivery
from viewloom.plans import ingest
from viewloom.session import create_literal_df, through_files
from viewloom.sources.dataset import Dataset
from viewloom.sources.feeds import VIEWING_LOGS
from viewloom.workspace import open_models


@pytest.fixture
def models(spark, sample_dir):
    return open_models(spark, sample_dir)


@pytest.fixture
def as_if_large(set_conf):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew threshold."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_conf("spark.sql.shuffle.partitions", "16")


def test_latest_delivery_uses_partition_pruning(spark, sample_dir, tmp_path):
    logs_df = Dataset(spark, sample_dir).read(VIEWING_LOGS)
    logs_df.write.partitionBy("ingestion_date").parquet(
        str(tmp_path / "raw_viewing_logs.parquet")
    )
    latest_df = get_latest_delivery(Dataset(spark, str(tmp_path)).read(VIEWING_LOGS))
    assert re.search(
        r"PartitionFilters: \[[^\]]*ingestion_date#\d+ = \w*Subquery",
        get_executed_plan(latest_df),
    )


def test_latest_ingested_delivery_is_found_without_reading_older_ones(lake, warehouse):
    days = [date(2025, 11, day) for day in (1, 2, 3, 4)]
    lines = [
        f'{{"session_id": "{name}", "watch_duration_seconds": 60}}' for name in "abcd"
    ]
    lines[2] = "not a record"
    for day, line in zip(days, lines, strict=True):
        lake.delivery(day, VIEWING_LOGS.file_name).write_bytes(line.encode())
    ingest.ingest_feed(lake, warehouse, VIEWING_LOGS)
    # Corrupt the oldest delivery so that any attempt to read it fails.
    (oldest_file,) = (
        ingest.raw_table(warehouse, VIEWING_LOGS).read(days[:1]).inputFiles()
    )
    Path(urlparse(oldest_file).path).write_bytes(b"not a Parquet file")

    def get_session_ids(as_of):
        models = ingest.load_ingested_models(warehouse, as_of, as_of)
        return rows_of(models.base_viewing_logs, "session_id")

    assert get_session_ids(days[3]) == [("d",)]
    assert get_session_ids(days[2]) == [("b",)]
    assert get_session_ids(date(2025, 10, 31)) == []


def test_partial_deduplication_runs_before_single_shuffle(models):
    plan = get_executed_plan(base.clean_delivery(VIEWING_LOGS, models.stg_viewing_logs))
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_hot_user_and_episode_keys_trigger_skew_joins(models, as_if_large):
    user_id, content_id = models.viewing_enriched.select(
        "user_id", "content_id"
    ).first()
    skewed_df = models.spark.sql(
        """SELECT * EXCEPT (user_id, content_id),
               if(hash(session_id) % 3 = 0, {user}, user_id) AS user_id,
               if(hash(session_id, 1) % 3 = 0, {content}, content_id) AS content_id
           FROM {sessions}""",
        user=user_id,
        content=content_id,
        sessions=models.base_viewing_logs,
    )
    plan = get_executed_plan(
        enriched.viewing_enriched(skewed_df, models.base_users, models.base_contents)
    )
    assert plan.count("Join(skew=true)") == 2


def test_fact_table_is_built_without_shuffling_sessions(models, warehouse, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "4k")
    set_conf("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    sessions_df = warehouse.publish(
        "intermediate", "viewing_enriched", models.viewing_enriched
    )
    plan = get_executed_plan(
        facts.fct_viewings(
            sessions_df, dimensions.build_series_listings(models.base_contents)
        )
    )
    assert plan.count("Join") == 1
    assert "Exchange" not in plan.split("BroadcastQueryStage")[0]


def test_anti_join_of_small_batch_does_not_shuffle_existing_table(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "4k")
    set_conf("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    existing_df = through_files(
        spark.range(20_000).selectExpr("id", "nullif(id % 2, 0) AS odd")
    )
    incoming_rows = [(1, 1), (2, None), (3, None), (None, None)]
    new_df = null_safe_anti_join(
        through_files(create_literal_df(spark, incoming_rows, "id long, odd long")),
        existing_df,
    )
    assert set(rows_of(new_df)) == {(3, None), (None, None)}
    _, below_semi_join = re.split(
        r"BroadcastHashJoin .* LeftSemi", get_executed_plan(new_df)
    )
    assert "Exchange hashpartitioning" not in below_semi_join


def test_materialised_models_are_read_with_column_pruning(models):
    plan = get_executed_plan(models.compute("base_viewing_logs").dim_devices)
    assert "ReadSchema: struct<device_type:string,os:string>" in plan


def test_stored_facts_are_sorted_by_date_within_each_file(spark, sample_dir):
    for path in fct_viewings(spark, sample_dir).inputFiles():
        dates = pq.ParquetFile(urlparse(path).path).read()["date_fk"].to_pylist()
        assert dates == sorted(dates)


def test_long_episode_lists_can_be_paginated(spark, tiny_slices):
    ids = [f"renard_s01e{number:02}" for number in range(25)]
    contents_df = spark.createDataFrame(
        [(id_,) for id_ in reversed(ids)], "content_id string"
    )
    assert rows_of(episodes_by_series_key(contents_df, page_size=10)) == [
        ("renard", 1, 10, ids[:10]),
        ("renard", 2, 10, ids[10:20]),
        ("renard", 3, 5, ids[20:]),
    ]
