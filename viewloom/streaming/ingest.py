"""Streaming ingestion of typed records from landing files, and upserts of enriched sessions."""

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from viewloom.functions.viewing import completion_rate
from viewloom.models.base import clean_rows, get_dedup_order
from viewloom.models.enriched import left_join_user_and_episode
from viewloom.operators.ranking import keep_first
from viewloom.session import materialise, temporary_files
from viewloom.sources.feeds import VIEWING_LOGS, Feed
from viewloom.sources.lake import Lake
from viewloom.sources.parsing import accepted_rows, rejected_lines
from viewloom.storage.files import Location
from viewloom.storage.tables import Table, Version
from viewloom.storage.warehouse import Warehouse
from viewloom.streaming.runner import is_batch_committed, start

# Pending session changes are merged once they outnumber the merged rows or span this many batches.
# This limits write amplification: each row is rewritten only a few times as the table grows.
MAX_PENDING_BATCHES = 500
SESSIONS_PER_TASK = 2_000_000


def get_ingest_tables(warehouse: Warehouse, feed: Feed) -> tuple[Table, Table]:
    """Return a feed's live table and the quarantine table for its rejected lines."""
    return (
        warehouse.table(
            "live", feed.name, partition_by="ingestion_date", rebalance=False
        ),
        warehouse.table(
            "quarantine", f"live_{feed.name}", partition_by="ingestion_date"
        ),
    )


def ingest_files(
    lake: Lake, warehouse: Warehouse, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Append valid records from new files to the live table and quarantine malformed lines.

    Files are parsed exactly as in ``Lake.read``. Each table tracks one source file per date. If
    that file no longer exists, the delivery was replaced, and the new files overwrite that date's
    partition. The stream does not detect files overwritten in place.
    """
    live_table, quarantine_table = get_ingest_tables(warehouse, feed)

    def path_exists(path: str) -> bool:
        return Location(lake.spark, path).exists()

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths_by_date = defaultdict(list)
        for path, day in batch_df.collect():
            if path_exists(path):
                paths_by_date[day].append(path)
        parsed_df = materialise(lake.scan_files(feed, paths_by_date))
        for table, select_rows in (
            (quarantine_table, rejected_lines),
            (live_table, accepted_rows),
        ):
            if not is_batch_committed(table, batch_id):
                tracked_paths = table.current().progress.get("witnesses", {})
                replaced_dates = [
                    day
                    for day in map(str, paths_by_date)
                    if day in tracked_paths and not path_exists(tracked_paths[day])
                ]
                tracked_paths |= {
                    str(day): paths[0] for day, paths in paths_by_date.items()
                }
                table.replace_partitions(
                    select_rows(feed, parsed_df),
                    replaced_dates,
                    batch=batch_id,
                    witnesses=tracked_paths,
                )
                table.compact()

    live_table.create_if_absent(feed.schema)
    return start(lake.new_files(feed), live_table, ingest_batch, every)


def upsert_enriched_sessions(
    logs_df: DataFrame,
    users: DataFrame,
    contents: DataFrame,
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest enriched record for each session. Read the table with ``current_sessions``.

    Existing and incoming rows are deduplicated using a total order, so arrival order is irrelevant.
    Each batch enriches and appends only its inserts and updates, as a separate ``batch`` partition.
    A batch with more rows than the table is merged immediately, with one shuffle and one write.
    """
    cleaned_df = clean_rows(VIEWING_LOGS, logs_df)
    dedup_order = ["ingestion_date DESC", *get_dedup_order(VIEWING_LOGS), "batch"]
    rate = completion_rate("watch_duration_seconds", "duration_minutes")
    enrichment_cols = [
        expr("user_known AND content_known AS is_matched"),
        expr("country AS user_country"),
        "series_name",
        when(col("content_known"), rate).alias("completion_rate"),
    ]

    def enrich(sessions_df: DataFrame) -> DataFrame:
        enriched_df = left_join_user_and_episode(sessions_df, users, contents)
        return enriched_df.select(*cleaned_df.columns, *enrichment_cols, "batch")

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch", lit(batch_id).cast("long"))

    def rewrite_table(batch_df: DataFrame, batch_id: int) -> None:
        table.expire()
        combined_df = table.read().unionByName(enrich(add_batch_id(batch_df, batch_id)))
        latest_df = add_batch_id(
            keep_first(combined_df, ["session_id"], dedup_order), batch_id
        )
        _commit_merged(table, table.draft(latest_df, SESSIONS_PER_TASK), batch_id)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = table.current().progress
        merged_count = progress.get("merged_rows", 0)
        pending_count = progress.get("pending_rows", 0)
        if batch_df.count() > merged_count + pending_count:
            rewrite_table(batch_df, batch_id)
            return
        # Stage the batch to get accurate size statistics, so Spark broadcasts small batches
        # instead of shuffling the table.
        with temporary_files(add_batch_id(batch_df, batch_id)) as incoming_df:
            existing_df = (
                table.read()
                .select(*incoming_df.columns)
                .join(incoming_df, "session_id", "left_semi")
            )
            latest_df = keep_first(
                existing_df.union(incoming_df), ["session_id"], dedup_order
            )
            changes_df = materialise(latest_df.filter(col("batch") == batch_id))
        pending_count += changes_df.count()
        version = table.append(
            enrich(changes_df), batch=batch_id, pending_rows=pending_count
        )
        if pending_count > merged_count or len(version.folders) > MAX_PENDING_BATCHES:
            _merge_changes(table, batch_id, merged_count + pending_count)

    table.create_if_absent(enrich(add_batch_id(cleaned_df, 0)).schema)
    return start(cleaned_df, table, upsert_batch, every)


def current_sessions(table: Table) -> DataFrame:
    """Return one row per session from ``upsert_enriched_sessions``, merging changes on read."""
    version = table.current()
    df = table.read(version=version)
    is_pending = col("batch") > version.progress.get("merged_batch", -1)
    changes_df = df.filter(is_pending)
    unchanged_df = df.filter(~is_pending).join(
        changes_df.select("session_id"), "session_id", "left_anti"
    )
    return unchanged_df.unionByName(
        keep_first(changes_df, ["session_id"], ["batch DESC"])
    )


def _merge_changes(table: Table, batch_id: int, max_rows: int) -> None:
    """Compact the table to one row per session. A new table's first batch needs no rewrite.

    Files superseded by the previous merge are only expired now, to give readers time to finish.
    """
    version = table.current()
    if version.kept:
        table.expire()
        sessions_df = current_sessions(table).withColumn(
            "batch", lit(batch_id).cast("long")
        )
        num_tasks = math.ceil(max_rows / SESSIONS_PER_TASK)
        num_tasks = max(
            num_tasks, sessions_df.sparkSession.sparkContext.defaultParallelism
        )
        version = table.draft(sessions_df.repartition(num_tasks, "session_id"))
    _commit_merged(table, version, batch_id)


def _commit_merged(table: Table, version: Version, batch_id: int) -> None:
    merged_df = table.read(version=version)
    progress = {
        "merged_batch": batch_id,
        "merged_rows": merged_df.count(),
        "pending_rows": 0,
    }
    progress["batch"] = batch_id
    table.commit(
        table.current().successor(merged_df.schema, [], version.written, progress)
    )
