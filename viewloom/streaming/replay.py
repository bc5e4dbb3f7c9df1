"""Replay stored deliveries as a stream, to backfill a live table or test restarts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from viewloom.sources.feeds import Feed
from viewloom.storage.files import Location


def split_into_waves(items: Sequence, waves: int) -> list[Sequence]:
    """Split ``items`` into ``waves`` consecutive chunks of nearly equal size. Some may be empty."""
    offsets = [math.ceil(len(items) * wave / waves) for wave in range(waves + 1)]
    return [items[start:end] for start, end in zip(offsets, offsets[1:])]


class Replay:
    """Stages a copy of a feed's deliveries and moves them to a stream's source folder in waves."""

    def __init__(self, feed: Feed, df: DataFrame, folder: Location, waves: int):
        self._feed = feed
        self._held = folder / "held"
        self._inbox = folder / "inbox"
        df.write.partitionBy("ingestion_date").parquet(self._held.uri)
        self._inbox.make_folder()
        self._waves = split_into_waves(self._held.names(), waves)

    def stream(self) -> DataFrame:
        """Return a stream of all released deliveries, including any released later."""
        return self._inbox.spark.readStream.schema(self._feed.schema).parquet(
            self._inbox.uri
        )

    def release_next_wave(self) -> None:
        """Move the oldest wave of staged deliveries into the source folder."""
        for partition_dir in self._waves.pop(0):
            (self._held / partition_dir).move_to(self._inbox / partition_dir)
