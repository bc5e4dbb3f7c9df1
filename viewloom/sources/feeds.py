"""Definitions of the four daily feeds, with their schemas and accepted values."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Feed:
    """A daily source export. The first column is the record id."""

    name: str
    file_name: str
    columns: dict[str, str]

    @property
    def table_name(self) -> str:
        """The name of the feed's raw table."""
        return f"raw_{self.name}"

    @property
    def id_column(self) -> str:
        """The column that identifies a record."""
        return next(iter(self.columns))

    @property
    def file_format(self) -> str:
        """The file format, taken from the extension: 'csv' or 'json'."""
        return self.file_name.rpartition(".")[2]

    @property
    def header(self) -> str:
        """The header row of the feed's CSV files."""
        return ",".join(self.columns)

    @property
    def record_schema(self) -> str:
        """The DDL schema of the records in the source files."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the raw table: the record columns followed by ``ingestion_date``."""
        return f"{self.record_schema}, ingestion_date date"

    def columns_of_type(self, data_type: str) -> list[str]:
        """Return the names of all columns with the given data type."""
        return [
            name
            for name, column_type in self.columns.items()
            if column_type == data_type
        ]


# A callable that returns a feed's raw rows across all deliveries.
FeedReader = Callable[[Feed], DataFrame]

CONTENTS = Feed(
    "contents",
    "contents.csv",
    {
        "content_id": "string",
        "title": "string",
        "series_name": "string",
        "season_number": "bigint",
        "episode_number": "bigint",
        "genre": "string",
        "target_age_group": "string",
        "production_type": "string",
        "release_date": "date",
        "duration_minutes": "double",
        "production_cost_euros": "double",
    },
)
USERS = Feed(
    "users",
    "users.csv",
    {
        "user_id": "string",
        "registration_date": "date",
        "country": "string",
        "age": "double",
        "subscription_type": "string",
    },
)
VIEWING_LOGS = Feed(
    "viewing_logs",
    "viewing_logs.json",
    {
        "session_id": "string",
        "user_id": "string",
        "content_id": "string",
        "start_timestamp": "timestamp",
        "end_timestamp": "timestamp",
        "watch_duration_seconds": "double",
        "device_type": "string",
        "os": "string",
    },
)
MENTIONS = Feed(
    "social_mentions",
    "social_media_mentions.json",
    {
        "mention_id": "string",
        "content_id": "string",
        "content_title_mentioned": "string",
        "platform": "string",
        "author_id": "string",
        "mention_text": "string",
        "likes_count": "bigint",
        "shares_count": "bigint",
        "publication_timestamp": "timestamp",
    },
)
FEEDS = (CONTENTS, USERS, VIEWING_LOGS, MENTIONS)

# Accepted values for the feeds' categorical columns.
GENRES = (
    "Action",
    "Aventure",
    "Comédie",
    "Éducatif",
    "Science-Fiction",
    "Fantaisie",
    "Documentaire",
)
TARGET_AGE_GROUPS = (
    "3-5 ans",
    "6-8 ans",
    "9-12 ans",
    "13-17 ans",
    "18-24 ans",
    "25-34 ans",
    "35-44 ans",
    "45-54 ans",
)
IN_HOUSE_PRODUCTION_TYPE = "Original"
PRODUCTION_TYPES = (IN_HOUSE_PRODUCTION_TYPE, "Achat")
COUNTRIES = ("FR", "BE", "CH", "LU")
SUBSCRIPTION_TYPES = ("Gratuit",)
PLATFORMS = ("Twitter", "Facebook", "TikTok", "Instagram")
