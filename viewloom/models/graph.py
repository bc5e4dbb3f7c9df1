"""The model dependency graph."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from viewloom.models import base, dimensions, enriched, facts
from viewloom.operators.joins import broadcast_if_small
from viewloom.operators.ranking import keep_first_of_repeats
from viewloom.operators.snapshots import filter_as_of, get_latest_delivery
from viewloom.session import run_in_parallel, through_files
from viewloom.sources.feeds import (
    CONTENTS,
    MENTIONS,
    USERS,
    VIEWING_LOGS,
    Feed,
    FeedReader,
)

LAYERS = {
    "staging": ("stg_contents", "stg_users", "stg_viewing_logs", "stg_social_mentions"),
    "base": ("base_contents", "base_users", "base_viewing_logs", "base_social_media"),
    "intermediate": ("viewing_enriched",),
    "marts": (
        "dim_users",
        "dim_content",
        "dim_series",
        "dim_devices",
        "dim_date",
        "fct_viewings",
    ),
}
LAYER_BY_MODEL = {name: layer for layer, names in LAYERS.items() for name in names}

# Sorting each file by date enables data skipping for date filters, without the shuffle or the many
# small files that partitioning these tables would cause.
SORT_COLUMN_BY_MODEL = {"viewing_enriched": "viewing_date", "fct_viewings": "date_fk"}


class Models(Mapping[str, DataFrame]):
    """Lazy DataFrames for all models over one raw feed source, accessible by attribute or name.

    Deliveries after ``as_of``, if set, are excluded. ``partitions`` maps each feed partitioned by
    delivery to its partition dates. ``use`` replaces a model with a materialised copy, which is
    read by any downstream model first accessed after that call.
    """

    def __init__(
        self,
        spark: SparkSession,
        reader: FeedReader,
        run_date: date,
        as_of: date | None = None,
        partitions: Mapping[Feed, Sequence[date]] | None = None,
    ):
        self.spark = spark
        self.run_date = run_date
        self._read = reader
        self.as_of = as_of
        self._partitions = partitions or {}
        self._stored: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in LAYER_BY_MODEL:
            raise KeyError(name)
        return getattr(self, name)

    def __iter__(self) -> Iterator[str]:
        return iter(LAYER_BY_MODEL)

    def __len__(self) -> int:
        return len(LAYER_BY_MODEL)

    def on(self, as_of: date) -> "Models":
        """Return the same models as of another date."""
        return Models(self.spark, self._read, self.run_date, as_of, self._partitions)

    def for_storage(self, name: str) -> DataFrame:
        """Return a model for writing, sorted within partitions if it has a sort column."""
        return (
            self[name].sortWithinPartitions(SORT_COLUMN_BY_MODEL[name])
            if name in SORT_COLUMN_BY_MODEL
            else self[name]
        )

    def use(self, name: str, df: DataFrame) -> None:
        """Read a model from ``df`` instead of computing it."""
        setattr(self, name, df)
        self._stored.add(name)

    def compute(self, *names: str) -> "Models":
        """Materialise the named models in parallel, for jobs that read them several times."""
        pending = [name for name in names if name not in self._stored]
        computed_dfs = run_in_parallel(
            self.spark, through_files, map(self._to_compute, pending)
        )
        for name, df in zip(pending, computed_dfs, strict=True):
            self.use(name, df)
        return self

    def find_repeated_sessions(self) -> "Models":
        """Eagerly find duplicate session IDs, so deduplication sorts and shuffles only those rows.

        Unlike ``compute``, this does not materialise the sessions: each consumer scans the logs
        for the columns it needs.
        """
        if "base_viewing_logs" not in self._stored:
            self.base_viewing_logs = self._to_compute("base_viewing_logs")
        return self

    def count_log_rows(self) -> int:
        """Count the rows in the latest log delivery, a cheap upper bound on the number of views."""
        return get_latest_delivery(self.stg_viewing_logs).count()

    def for_lookup(self, name: str) -> DataFrame:
        """Return a model for a lookup join, with a broadcast hint if materialised and small."""
        return broadcast_if_small(self[name]) if name in self._stored else self[name]

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows, excluding deliveries after ``as_of``."""
        return filter_as_of(self._read(feed), self.as_of)

    def _to_compute(self, name: str) -> DataFrame:
        """Return a model, detecting duplicates eagerly if it is ``base_viewing_logs``."""
        if name != "base_viewing_logs":
            return self[name]
        partition_dates = self._partitions.get(VIEWING_LOGS)
        return base.build_base_model(
            VIEWING_LOGS, self.stg_viewing_logs, partition_dates, keep_first_of_repeats
        )

    def _cleaned(self, feed: Feed, staging_df: DataFrame) -> DataFrame:
        return base.build_base_model(feed, staging_df, self._partitions.get(feed))

    @cached_property
    def stg_contents(self) -> DataFrame:
        return base.build_staging_model(CONTENTS, self.raw(CONTENTS))

    @cached_property
    def stg_users(self) -> DataFrame:
        return base.build_staging_model(USERS, self.raw(USERS))

    @cached_property
    def stg_viewing_logs(self) -> DataFrame:
        return base.build_staging_model(VIEWING_LOGS, self.raw(VIEWING_LOGS))

    @cached_property
    def stg_social_mentions(self) -> DataFrame:
        return base.build_staging_model(MENTIONS, self.raw(MENTIONS))

    @cached_property
    def base_contents(self) -> DataFrame:
        return self._cleaned(CONTENTS, self.stg_contents)

    @cached_property
    def base_users(self) -> DataFrame:
        return self._cleaned(USERS, self.stg_users)

    @cached_property
    def base_viewing_logs(self) -> DataFrame:
        return self._cleaned(VIEWING_LOGS, self.stg_viewing_logs)

    @cached_property
    def base_social_media(self) -> DataFrame:
        return self._cleaned(MENTIONS, self.stg_social_mentions)

    @cached_property
    def viewing_enriched(self) -> DataFrame:
        return enriched.viewing_enriched(
            self.base_viewing_logs,
            self.for_lookup("base_users"),
            self.for_lookup("base_contents"),
        )

    @property
    def views(self) -> DataFrame:
        """The enriched sessions that reports count as views."""
        return facts.filter_countable_views(self.viewing_enriched)

    @cached_property
    def social_engagement(self) -> DataFrame:
        return enriched.social_engagement(self.base_social_media)

    @cached_property
    def dim_users(self) -> DataFrame:
        return dimensions.dim_users(self.base_users, self.run_date)

    @cached_property
    def dim_content(self) -> DataFrame:
        return dimensions.dim_content(
            self.base_contents, self.viewing_enriched, self.base_social_media
        )

    @cached_property
    def dim_series(self) -> DataFrame:
        return dimensions.dim_series(self.base_contents, self.viewing_enriched)

    @cached_property
    def dim_devices(self) -> DataFrame:
        return dimensions.dim_devices(self.base_viewing_logs)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark)

    @cached_property
    def fct_viewings(self) -> DataFrame:
        listings_df = dimensions.build_series_listings(self.base_contents)
        return facts.fct_viewings(self.viewing_enriched, listings_df)
