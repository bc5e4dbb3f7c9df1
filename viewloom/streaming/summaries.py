"""Live summaries that a late row can revise. Their tables are partitioned by ``week``.

Such a summary needs the facts behind it for as long as rows may be late. As stream state, a shared
account's facts would be one huge value. So each job keeps them in a Parquet log beside its table.
A batch adds the facts that the log lacks, and only the summaries that those touch are recomputed.
Deliveries repeat nearly everything, so that is a small part, and their order does not matter.
Picking those summaries out costs more than it saves when a batch is large, as in a backfill. Its
weeks are then recomputed whole.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, size
from pyspark.sql.streaming import StreamingQuery

from viewloom.functions.dates import utc_date
from viewloom.functions.numbers import total
from viewloom.functions.viewing import BINGE_EPISODES
from viewloom.operators.joins import (
    distinct_anti_join,
    lookup_join,
    null_safe_anti_join,
)
from viewloom.operators.ordered import summarise_runs
from viewloom.session import temporary_files
from viewloom.storage.tables import Table, get_partition_values
from viewloom.streaming import events
from viewloom.streaming.runner import is_batch_committed, start

# A batch is large if it has more than this share of the rows that the log holds for its weeks.
LARGE_BATCH_RATIO = 0.25
VISIT_GAP_MINUTES = 60
USER_VISITS_SCHEMA = (
    "user_id string, first_start timestamp, last_start timestamp, "
    "sessions long, episodes long, week date"
)

# From the fact log and the weeks of its last write: the new rows, and the weeks that they replace.
RefreshFn = Callable[[Table, list[str]], tuple[DataFrame, list[str]]]


def binge_alerts(
    logs: DataFrame, contents: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Each user, series and day with a binge's worth of episodes, and when that was reached."""
    series = contents.select("content_id", "series_name").dropna()
    sitting = ["user_id", "series_name", "viewing_date", "week"]

    def summarise(facts: DataFrame) -> DataFrame:
        episodes = (
            lookup_join(facts, series, "content_id", "inner")
            .groupBy(*sitting, "content_id")
            .agg(F.min("start_timestamp").alias("reached_at"))
        )
        # A sitting's list is no longer than its series has episodes.
        starts = expr("sort_array(collect_list(reached_at)) AS starts")
        alerts = (
            episodes.groupBy(*sitting)
            .agg(starts)
            .filter(size("starts") >= BINGE_EPISODES)
        )
        return alerts.select(
            *sitting,
            size("starts").cast("long").alias("episodes"),
            get("starts", BINGE_EPISODES - 1).alias("reached_at"),
        )

    starts = events.get_valid_user_sessions(logs).select(
        "user_id",
        col("event_date").alias("viewing_date"),
        "content_id",
        "start_timestamp",
        events.get_week_partition("event_date"),
    )
    return _start_daily_summary(
        starts, ["user_id", "viewing_date"], summarise, table, every
    )


def buzz_and_views(
    logs: DataFrame, mentions: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Sessions, mentions and likes per episode and day.

    The streams are stacked rather than joined, so either may run ahead by any distance.
    """
    cell = ["content_id", "event_date"]

    def summarise(facts: DataFrame) -> DataFrame:
        # The log holds a session once per cell, but a mention once for each count of its likes.
        posts = facts.filter("mention_id IS NOT NULL").groupBy(
            *cell, "week", "mention_id"
        )
        return (
            posts.agg(F.max("likes_count").alias("likes"))
            .unionByName(facts.filter("mention_id IS NULL"), allowMissingColumns=True)
            .groupBy(*cell, "week")
            .agg(
                expr("count(session_id) AS sessions"),
                expr("count(mention_id) AS mentions"),
                total("likes").alias("likes"),
            )
        )

    watched = events.get_valid_sessions(logs).select(*cell, "session_id")
    posted = events.get_valid_mentions(mentions).select(
        *cell, "mention_id", "likes_count"
    )
    both = watched.unionByName(posted, allowMissingColumns=True).filter(
        "content_id IS NOT NULL"
    )
    both = both.select("*", events.get_week_partition("event_date"))
    return _start_daily_summary(both, cell, summarise, table, every)


def user_visits(
    logs: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Each user's visits: sessions that start less than ``VISIT_GAP_MINUTES`` apart.

    A visit is filed under the week of its last start, so new facts can reopen visits from the week
    before theirs on. The users concerned get those recomputed: from their facts of those weeks, and
    from the older facts of a visit that reaches into them, however far back it goes.
    """

    def refresh(log: Table, weeks: list[str]) -> tuple[DataFrame, list[str]]:
        boundary = date.fromisoformat(weeks[0]) - timedelta(weeks=1)
        logged = get_partition_values(log.current().folders)
        reopened = [week for week in logged if week >= str(boundary)]
        facts = log.read(reopened)
        stored = table.read(reopened)
        kept = table.read([])
        ongoing = stored.filter(utc_date("first_start") < boundary)
        if not _is_large_batch(log.read_last_write(), facts):
            users = log.read_last_write().select("user_id").distinct()
            facts = lookup_join(facts, users, "user_id", "left_semi")
            kept = lookup_join(stored, users, "user_id", "left_anti")
            ongoing = ongoing.join(users, "user_id")

        (since,) = ongoing.select(
            F.min(events.get_week_partition(utc_date("first_start")))
        ).first()
        if since:
            older = log.read(
                week for week in logged if str(since) <= week < str(boundary)
            )
            older = lookup_join(
                older, ongoing.select("user_id", "first_start"), "user_id", "inner"
            )
            facts = facts.unionByName(
                older.filter("start_timestamp >= first_start")[facts.columns]
            )
        return kept.unionByName(_aggregate_visits(facts)), reopened

    starts = events.get_valid_user_sessions(logs).select(
        "user_id",
        "start_timestamp",
        "session_id",
        "content_id",
        events.get_week_partition("event_date"),
    )
    table.create_if_absent(USER_VISITS_SCHEMA)
    return _start_with_fact_log(starts, refresh, table, every)


def _aggregate_visits(facts: DataFrame) -> DataFrame:
    def different_ids(rows: DataFrame, visit: list[str]) -> DataFrame:
        """Two distinct counts in one aggregation would shuffle two more copies of every row."""
        ids = "stack(2, session_id, NULL, NULL, content_id) AS (session_id, content_id)"
        return (
            rows.selectExpr(*visit, "start_timestamp", ids)
            .groupBy(*visit, "session_id", "content_id")
            .agg(
                expr("min(start_timestamp) AS first_start"),
                expr("max(start_timestamp) AS last_start"),
            )
        )

    visits = summarise_runs(
        facts,
        keys=["user_id"],
        order=["start_timestamp", "session_id"],
        remember=["start_timestamp"],
        continues=expr(
            f"start_timestamp < previous.start_timestamp + INTERVAL {VISIT_GAP_MINUTES} MINUTES"
        ),
        aggregates=[
            expr("min(first_start) AS first_start"),
            expr("max(last_start) AS last_start"),
            expr("count(session_id) AS sessions"),
            expr("count(content_id) AS episodes"),
        ],
        condense=different_ids,
    )
    return visits.select("*", events.get_week_partition(utc_date("last_start")))


def _start_daily_summary(
    facts: DataFrame,
    scope: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
    table: Table,
    every: str | None,
) -> StreamingQuery:
    """Keep a summary whose rows depend only on facts with the same ``scope``: a key and a day."""

    def refresh(log: Table, weeks: list[str]) -> tuple[DataFrame, list[str]]:
        if _is_large_batch(log.read_last_write(), log.read(weeks)):
            return summarise(log.read(weeks)), weeks
        touched = log.read_last_write().select(*scope).distinct()
        fresh = summarise(lookup_join(log.read(weeks), touched, scope, "left_semi"))
        return (
            fresh.unionByName(
                lookup_join(table.read(weeks), touched, scope, "left_anti")
            ),
            weeks,
        )

    table.create_if_absent(summarise(_get_fact_log(table, facts).read([])).schema)
    return _start_with_fact_log(facts, refresh, table, every)


def _start_with_fact_log(
    facts: DataFrame, refresh: RefreshFn, table: Table, every: str | None
) -> StreamingQuery:
    log = _get_fact_log(table, facts)

    def log_new_facts(batch: DataFrame, batch_id: int) -> None:
        logged = log.read(log.partitions_in(batch))
        if _is_large_batch(batch, logged):
            # Each task has enough facts for files of its own, so they are not gathered by week.
            as_grouped = Table(log.location, log.partition_by, rebalance=False)
            as_grouped.append(distinct_anti_join(batch, logged), batch=batch_id)
        else:
            # Stored with their true size, few arrivals are broadcast and the log is not shuffled.
            with temporary_files(batch.distinct()) as arrived:
                log.append(null_safe_anti_join(arrived, logged), batch=batch_id)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(log, batch_id):
            log_new_facts(batch, batch_id)
        weeks = get_partition_values(log.current().written)
        rows, replaced = refresh(log, weeks) if weeks else (table.read([]), [])
        table.replace_partitions(rows, replaced, batch=batch_id)
        log.compact()

    return start(facts, table, apply, every)


def _is_large_batch(rows: DataFrame, logged: DataFrame) -> bool:
    return rows.count() > LARGE_BATCH_RATIO * logged.count()


def _get_fact_log(table: Table, facts: DataFrame) -> Table:
    log = Table(table.location / "facts", partition_by="week")
    log.create_if_absent(facts.schema)
    return log
