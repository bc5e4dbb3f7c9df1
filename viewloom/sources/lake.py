"""Date-partitioned data lake: ``<root>/<env>/raw_data/ingestion_date=YYYY-MM-DD/<feed file name>``.

A delivery is either a single file with that name or a directory of part files. External deliveries
are validated line by line. Deliveries written by ``Lake.land`` from typed rows include a marker
file and are read back as written, including line breaks inside CSV fields.
"""

import re
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    count,
    expr,
    lit,
    md5,
    regexp_extract,
    struct,
    unix_millis,
    when,
)

from viewloom.operators.joins import union_all
from viewloom.session import create_literal_df
from viewloom.sources.feeds import FEEDS, Feed
from viewloom.sources.parsing import (
    BYTE_ORDER_MARK,
    LOSSLESS_JSON_OPTIONS,
    UNLIMITED_STRING_OPTIONS,
    accepted_rows,
    parse_lines,
    drop_header_lines,
)
from viewloom.storage.files import Location, generate_unique_name
from viewloom.storage.warehouse import get_environment_folder

# Gzip and multi-line CSV files are not splittable, so file size bounds the work per read task.
ROWS_PER_FILE = 500_000
LINES_PER_CHUNK = 50_000
FILES_PER_BATCH = 10_000

_DATE_PARTITION_PREFIX = "ingestion_date="
_TYPED_MARKER = "_typed.json"
_SAFE_FILE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,99}\z"
_PARSE_METADATA_SCHEMA = "source_file string, bad_line string"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LISTING_SCHEMA = f"{_FILE_SCHEMA}, ingestion_date date"
_SOURCE_FILE_EXPR = "_metadata.file_path AS source_file"
# By default, a file stream ignores files a week older than the latest one it has seen. A file
# can also go missing after listing if its delivery is replaced.
_STREAM_OPTIONS = {"maxFileAge": "365000d", "ignoreMissingFiles": "true"}

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    "json": LOSSLESS_JSON_OPTIONS,
}
# With a sentinel nullValue, unquoted empty fields are read as null and quoted ones stay empty.
_READ_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {"mode": "FAILFAST", "multiLine": "true", "nullValue": "\uffff\ufffe"},
    "json": UNLIMITED_STRING_OPTIONS | {"mode": "FAILFAST"},
}


class Lake:
    """The data lake for a single environment."""

    def __init__(self, spark: SparkSession, root: str, env: str):
        self.spark = spark
        self.location = get_environment_folder(spark, root, env)
        self.raw_data = self.location / "raw_data"

    def delivery(self, day: date | str, file_name: str) -> Location:
        """Return the location of a feed's delivery for an ingestion date."""
        return self.raw_data / f"{_DATE_PARTITION_PREFIX}{day}" / file_name

    def dates(self, feed: Feed | None = None) -> list[date]:
        """List ingestion dates, optionally only those with a delivery for ``feed``."""
        days = _list_partition_dates(self.raw_data)
        return [
            day
            for day in days
            if feed is None or self.delivery(day, feed.file_name).exists()
        ]

    def missing_feeds(self, day: date) -> list[str]:
        """Return the file names of feeds with no delivery on the given date."""
        names = (feed.file_name for feed in FEEDS)
        return [name for name in names if not self.delivery(day, name).exists()]

    def land(self, feed: Feed, df: DataFrame, compression: str = "none") -> list[date]:
        """Write typed rows partitioned by ``ingestion_date`` and return the dates written.

        Only this feed's existing deliveries for those dates are replaced.
        """
        staging_dir = self.location / "incoming" / generate_unique_name("landing-")
        (
            df.select(*feed.columns, "ingestion_date")
            .write.partitionBy("ingestion_date")
            .options(**_WRITE_OPTIONS[feed.file_format])
            .options(compression=compression, maxRecordsPerFile=ROWS_PER_FILE)
            .save(staging_dir.uri, format=feed.file_format)
        )
        days = _list_partition_dates(staging_dir)
        for day in days:
            partition_dir = staging_dir / f"{_DATE_PARTITION_PREFIX}{day}"
            (partition_dir / _TYPED_MARKER).write_json({"schema": feed.record_schema})
            self._deliver(partition_dir, day, feed.file_name)
        return days

    def land_lines(self, lines_df: DataFrame) -> None:
        """Write deliveries that were received as numbered lines of text.

        ``lines_df`` has ``ingestion_date``, ``file_name``, ``file_id``, ``line_no`` and
        ``line_text``. Large files are split into chunks and written in parallel. For CSV feeds,
        the original first line is dropped and each part file gets its own header.
        """
        headers = {
            f.file_name: BYTE_ORDER_MARK + f.header
            for f in FEEDS
            if f.file_format == "csv"
        }
        num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name = col("file_name")
        is_csv = name.isin(*headers)
        fallback_name = concat(lit("stray-"), md5(name))
        lines_df = lines_df.select(
            "ingestion_date",
            when(name.rlike(_SAFE_FILE_NAME_PATTERN), name)
            .otherwise(fallback_name)
            .alias("file_name"),
            expr(
                f"int(pmod(hash(file_id) + line_no div {LINES_PER_CHUNK}, {num_tasks})) AS task"
            ),
            struct("file_id", "line_no").alias("position"),
            "line_text",
        )
        csv_parts_df = (
            lines_df.filter(is_csv)
            .select("ingestion_date", "file_name", "task")
            .distinct()
        )
        headers_df = csv_parts_df.withColumn("line_text", name).replace(
            headers, subset="line_text"
        )

        staging_dir = self.location / "incoming" / generate_unique_name("lines-")
        (
            lines_df.filter(~is_csv | (col("position.line_no") != 1))
            .unionByName(headers_df, allowMissingColumns=True)
            .repartitionById(num_tasks, "task")
            .sortWithinPartitions(
                "ingestion_date", "file_name", asc_nulls_first("position")
            )
            .select("ingestion_date", "file_name", "line_text")
            .write.partitionBy("ingestion_date", "file_name")
            .text(staging_dir.uri)
        )
        for day in _list_partition_dates(staging_dir):
            partition_dir = staging_dir / f"{_DATE_PARTITION_PREFIX}{day}"
            for subdir in partition_dir.names():
                self._deliver(
                    partition_dir / subdir, day, subdir.removeprefix("file_name=")
                )

    def scan(self, feed: Feed, dates: Iterable[date] | None = None) -> DataFrame:
        """Read a feed's valid records and malformed lines, in the ``parse_lines`` output schema.

        Only files for the selected ``dates`` are listed and read.
        """
        days = (
            self.dates(feed)
            if dates is None
            else sorted(set(dates) & set(self.dates(feed)))
        )
        return self.scan_files(
            feed, {day: [self.delivery(day, feed.file_name).uri] for day in days}
        )

    def scan_files(
        self, feed: Feed, paths_by_date: Mapping[date, Iterable[str]]
    ) -> DataFrame:
        """Like ``scan``, but read only the given paths from each date's delivery."""
        typed_paths, external_paths = [], []
        for day, paths in paths_by_date.items():
            is_typed = (self.delivery(day, feed.file_name) / _TYPED_MARKER).exists()
            (typed_paths if is_typed else external_paths).extend(
                map(_escape_glob, paths)
            )
        dfs = []
        if typed_paths:
            reader = self._reader(feed.schema).options(
                **_READ_OPTIONS[feed.file_format]
            )
            typed_df = reader.load(typed_paths, format=feed.file_format)
            dfs.append(
                typed_df.selectExpr("*", _SOURCE_FILE_EXPR, "string(NULL) AS bad_line")
            )
        if external_paths:
            reader = self._reader("line_text string, ingestion_date date")
            lines_df = reader.text(external_paths, lineSep="\n").selectExpr(
                "*", _SOURCE_FILE_EXPR
            )
            is_csv = feed.file_format == "csv"
            dfs.append(
                parse_lines(feed, drop_header_lines(lines_df) if is_csv else lines_df)
            )
        return union_all(
            dfs
            or [
                create_literal_df(
                    self.spark, [], f"{feed.schema}, {_PARSE_METADATA_SCHEMA}"
                )
            ]
        )

    def read(self, feed: Feed, dates: Iterable[date] | None = None) -> DataFrame:
        """Read a feed's valid records, including the ``ingestion_date`` partition column."""
        return accepted_rows(feed, self.scan(feed, dates))

    def new_files(self, feed: Feed) -> DataFrame:
        """Stream the ``path`` and ``ingestion_date`` of a feed's files as they arrive."""
        return self._stream(feed, "binaryFile", _FILE_SCHEMA).select(
            "path", "ingestion_date"
        )

    def read_stream(self, feed: Feed) -> DataFrame:
        """Stream a feed's valid records. Only line-delimited JSON feeds are supported."""
        if feed.file_format != "json":
            raise ValueError(
                f"records of {feed.file_name} can span lines; stream its new_files"
            )
        lines_df = self._stream(feed, "text", "line_text string", lineSep="\n")
        return accepted_rows(feed, parse_lines(feed, lines_df))

    def inventory(self, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
        """Return file count, size and last modified time per delivery, without opening files."""
        paths = [
            self.delivery(day, f.file_name).uri for f in feeds for day in self.dates(f)
        ]
        file_name = regexp_extract(
            "path", f".*/{_DATE_PARTITION_PREFIX}[^/]+/([^/]+)", 1
        )
        if paths:
            files_df = self._reader(_LISTING_SCHEMA).load(paths, format="binaryFile")
        else:
            files_df = create_literal_df(self.spark, [], _LISTING_SCHEMA)
        return files_df.groupBy("ingestion_date", file_name.alias("file_name")).agg(
            count("*").alias("file_count"),
            F.sum("length").alias("size_bytes"),
            unix_millis(F.max("modificationTime")).alias("modified_millis"),
        )

    def _reader(self, schema: str) -> DataFrameReader:
        return self.spark.read.schema(schema).option("basePath", self.raw_data.uri)

    def _stream(
        self, feed: Feed, file_format: str, schema: str, **options: str
    ) -> DataFrame:
        self.raw_data.make_folder()
        options |= _STREAM_OPTIONS | {"maxFilesPerTrigger": FILES_PER_BATCH}
        path_glob = self.delivery("*", feed.file_name).uri
        # Partition discovery would require a file to exist when the stream is defined.
        day = regexp_extract(
            "_metadata.file_path", f".*/{_DATE_PARTITION_PREFIX}([^/]+)/", 1
        )
        stream_df = self.spark.readStream.load(
            path_glob, file_format, schema, **options
        )
        return stream_df.withColumn("ingestion_date", day.cast("date"))

    def _deliver(self, staged_dir: Location, day: date, file_name: str) -> None:
        """Move a staged delivery into place, archiving any existing one under ``replaced``."""
        target = self.delivery(day, file_name)
        if target.exists():
            target.move_to(
                self.location / "replaced" / generate_unique_name(f"{day}-") / file_name
            )
        staged_dir.move_to(target)


def _list_partition_dates(folder: Location) -> list[date]:
    names = folder.names(_DATE_PARTITION_PREFIX)
    return [
        date.fromisoformat(name.removeprefix(_DATE_PARTITION_PREFIX)) for name in names
    ]


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
