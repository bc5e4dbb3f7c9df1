"""Definitions of the warehouse's live tables and the inputs of their streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewloom.sources.feeds import MENTIONS, VIEWING_LOGS, Feed, FeedReader
from viewloom.storage.tables import Table
from viewloom.storage.warehouse import Warehouse
from viewloom.streaming import counters, ingest, summaries


@dataclass(frozen=True)
class LiveJob:
    """A streaming job that maintains a live table.

    ``job`` is called with one stream per entry in ``feeds``, followed by the ``lookups``
    DataFrames, the target table and the trigger interval.
    """

    name: str
    job: Callable[..., StreamingQuery]
    feeds: tuple[Feed, ...] = (VIEWING_LOGS,)
    lookups: tuple[str, ...] = ()
    partition_by: str = "week"
    rebalance: bool = True
    rows_of: Callable[[Table], DataFrame] = Table.read

    def table(self, warehouse: Warehouse) -> Table:
        """Return the job's target table."""
        return warehouse.table("live", self.name, self.partition_by, self.rebalance)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the job's current result, without the partition column."""
        return self.rows_of(self.table(warehouse)).drop(self.partition_by)

    def start(
        self,
        warehouse: Warehouse,
        read_stream: FeedReader,
        models: Mapping[str, DataFrame],
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. ``read_stream`` returns a feed's raw rows as a stream."""
        inputs = [
            *map(read_stream, self.feeds),
            *(models[name] for name in self.lookups),
        ]
        return self.job(*inputs, self.table(warehouse), every)


ENRICHED_SESSIONS = LiveJob(
    "enriched_sessions",
    ingest.upsert_enriched_sessions,
    lookups=("base_users", "base_contents"),
    partition_by="batch",
    rebalance=False,
    rows_of=ingest.current_sessions,
)
HOURLY_AUDIENCE = LiveJob("hourly_audience", counters.hourly_audience)
BINGE_ALERTS = LiveJob(
    "binge_alerts", summaries.binge_alerts, lookups=("base_contents",)
)
USER_VISITS = LiveJob("user_visits", summaries.user_visits)
BUZZ_AND_VIEWS = LiveJob(
    "buzz_and_views", summaries.buzz_and_views, (VIEWING_LOGS, MENTIONS)
)

LIVE_JOBS = {
    job.name: job
    for job in (
        ENRICHED_SESSIONS,
        HOURLY_AUDIENCE,
        BINGE_ALERTS,
        USER_VISITS,
        BUZZ_AND_VIEWS,
    )
}
