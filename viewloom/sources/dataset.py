"""Reader for a folder of Parquet tables: the raw feeds and their reference data."""

from pyspark.sql import DataFrame, SparkSession

from viewloom.session import apply_runtime_settings
from viewloom.sources.feeds import FEEDS, Feed

SCHEMAS = {
    **{feed.table_name: feed.schema for feed in FEEDS},
    "erasure_requests": "request_id bigint, user_id string, requested_on date",
    "feed_lines": (
        "line_id bigint, ingestion_date date, file_name string, "
        "file_id bigint, line_no bigint, line_text string"
    ),
    "label_mappings": "label_kind string, raw_label string, standard_label string",
    "mention_labels": "mention_id string, sentiment_label bigint",
    "stop_words": "stop_word string",
    "title_list": "title_id bigint, title string, title_type string, release_year bigint",
}


class Dataset:
    """Reads ``<folder>/<table>.parquet``, a file or a directory, with an explicit schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_runtime_settings(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read one of the tables defined in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows across all deliveries."""
        return self.table(feed.table_name)
