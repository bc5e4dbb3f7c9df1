"""Read and write indexed WARC archives, fetching only the byte ranges of the selected records.

Archives are opened with ``pyarrow.fs``, so they can be stored on any filesystem that it supports
and that all executors can access.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from viewloom.llm import warc_format
from viewloom.llm.frames import (
    left_join_results,
    partition_count,
    stored,
    task_count,
    to_utf8_bytes,
)
from viewloom.llm.tasks import chunks, map_batches, ship_library, repartition_if_small
from viewloom.storage.files import Location

MIN_REVISIT_BYTES = 100
TARGET_ARCHIVE_BYTES = 1 << 30
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20
BYTES_PER_TASK = 128 << 20

_INDEX_BATCH_SIZE = 10_000
_LOCATION_COLUMNS = ("archive", "offset", "length")
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` to a new ``folder`` and return its index.

    The payload is ``html`` as UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the smallest ``page_id`` (nulls last) is written as a response
    and the rest as revisits of it. Rows with that same id and payload are all responses. A null
    ``url`` is written as ``about:blank``, a null id gets no header, and other columns are ignored.

    Each task attempt writes its own files, and an archive becomes visible only once Spark commits
    the index rows that reference it. A lost executor therefore leaves at worst an orphaned file.
    """
    spark = pages.sparkSession
    root = Location(spark, folder)
    (root / "archives").make_folder()
    url = make_valid_utf8(col("url").cast("string"))
    records = pages.select(
        col("page_id").cast("long"),
        url,
        to_utf8_bytes("html"),
        sha2(to_utf8_bytes("html"), 256),
    )
    records = records.toDF("page_id", "url", "payload", "payload_digest")
    original_page = F.min(
        struct(isnull("page_id").alias("is_unnamed"), "page_id", "url")
    )
    originals = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(original_page.alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    records = left_join_results(
        repartition_if_small(records),
        stored(originals.drop("copies")),
        payload_digest=records.payload_digest,
    )

    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    write_partition = partial(
        _write_partition,
        folder=(root / "archives").absolute_uri(),
        date=f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
    )
    ship_library(spark)
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        (root / "index").uri
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which has one row per record.

    Rows hold ``page_id``, ``url``, ``record_type``, ``payload_digest`` and the record's location:
    ``archive`` is the file URI, and ``offset`` and ``length`` are the gzip member's byte range.
    """
    root = Location(spark, folder)
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        (root / "index").uri
    )
    archives_uri = lit((root / "archives").absolute_uri())
    return index.withColumn("archive", concat_ws("/", archives_uri, "archive"))


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Build an index in the ``read_index`` schema for unindexed ``.warc.gz`` files under ``path``.

    Each record must be a separate gzip member. Files are streamed, so they can be of any size.
    """
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    files = spark.read.load(path, "binaryFile", **options).select("path")
    return stored(map_batches(files, _index_files, from_arrow_schema(_INDEX_SCHEMA)))


def read_records(selected: DataFrame) -> DataFrame:
    """Read the records for the ``selected`` index rows. Revisits have an empty ``payload``.

    All columns come from the archives: ``page_id``, ``url``, ``record_type``, ``payload_digest``,
    ``refers_to`` and ``payload``. A corrupt record fails the job, and the error gives its location.
    """
    return _fetch_records(selected.select(*_LOCATION_COLUMNS)).select("record.*")


def read_pages(index: DataFrame, selected: DataFrame | None = None) -> DataFrame:
    """Read all or only the ``selected`` rows like ``read_records``, resolving revisit payloads.

    A revisit whose original is not in the ``index`` has a null payload.
    """
    selected = index if selected is None else selected
    revisits = read_records(selected.where("record_type = 'revisit'")).drop("payload")
    responses = index.where("record_type = 'response'")
    locations = responses.groupBy("payload_digest").agg(
        F.min(struct(*_LOCATION_COLUMNS)).alias("place")
    )
    revisits = revisits.select(struct("*").alias("revisit"))
    revisits = stored(
        left_join_results(
            revisits, locations, payload_digest=col("revisit.payload_digest")
        )
    )
    non_revisits = selected.where("record_type != 'revisit'").select(*_LOCATION_COLUMNS)
    resolved = revisits.where("place IS NOT NULL").select("place.*", "revisit")
    fetched = _fetch_records(
        resolved.unionByName(non_revisits, allowMissingColumns=True)
    )
    page = coalesce("revisit", col("record").dropFields("payload")).alias("page")
    unresolved = revisits.where("place IS NULL").selectExpr("revisit", "binary(NULL)")
    return (
        fetched.select(page, "record.payload")
        .union(unresolved)
        .select("page.*", "payload")
    )


def coalesce_ranges(
    locations: Sequence[tuple[str, int, int]],
    largest_gap: int = MAX_GAP_BYTES,
    largest_read: int = MAX_READ_BYTES,
) -> Iterator[slice]:
    """Coalesce sorted (archive, offset, length) ranges, yielding one slice of them per read."""
    group_start, requested_bytes = 0, 0
    for i, (archive, offset, length) in enumerate(locations):
        if i and (
            archive != locations[group_start][0]
            or offset - sum(locations[i - 1][1:]) > largest_gap
            or max(offset - locations[group_start][1], requested_bytes) + length
            > largest_read
        ):
            yield slice(group_start, i)
            group_start, requested_bytes = i, 0
        requested_bytes += length
    if locations:
        yield slice(group_start, len(locations))


def _fetch_records(locations: DataFrame) -> DataFrame:
    """Add the ``record`` at each row's location. Rows for a hot record are spread across tasks."""
    (total_bytes,) = locations.agg(F.sum("length")).first()
    num_tasks = task_count(
        locations, partition_count(locations, total_bytes or 0, BYTES_PER_TASK)
    )
    partitioned_df = locations.repartitionByRange(
        num_tasks, "archive", "offset", xxhash64(*locations.columns)
    )
    schema = locations.withColumn(
        "record", lit(None).cast(from_arrow_schema(_RECORD_SCHEMA))
    ).schema
    return map_batches(
        partitioned_df.sortWithinPartitions("archive", "offset"), _read_ranges, schema
    )


def _read_ranges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    locations = list(
        zip(*(batch[name].to_pylist() for name in _LOCATION_COLUMNS), strict=True)
    )
    for group in coalesce_ranges(locations):
        archive, start, _ = locations[group.start]
        fs, path = _resolve_filesystem(archive)
        with fs.open_input_file(path) as file:
            data = memoryview(
                file.read_at(sum(locations[group.stop - 1][1:]) - start, start)
            )
        records = []
        for _, offset, length in locations[group]:
            try:
                record = warc_format.decode_record(
                    data[offset - start : offset - start + length]
                )
            except ValueError as error:
                raise ValueError(f"{archive} at {offset}: {error}") from error
            records.append(_extract_record_columns(record))
        yield batch[group].append_column(
            "record", pa.array(records, pa.struct(_RECORD_SCHEMA))
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def _extract_record_columns(record: warc_format.WarcRecord) -> tuple:
    return (
        record.number("page-id"),
        record.headers.get("warc-target-uri"),
        record.headers["warc-type"],
        record.headers.get("warc-payload-digest", "").partition(":")[2],
        record.number("refers-to-page-id"),
        record.payload,
    )


def _index_files(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for archive in batch["path"].to_pylist():
        yield from _batch_index_entries(_iter_index_entries(archive))


def _iter_index_entries(archive: str) -> Iterator[dict]:
    (fs, path), offset = _resolve_filesystem(archive), 0
    with fs.open_input_stream(path, None, MAX_READ_BYTES) as file:
        try:
            for member in warc_format.split_members(file):
                columns = _extract_record_columns(warc_format.decode_record(member))
                location = {"archive": archive, "offset": offset, "length": len(member)}
                yield dict(
                    zip(_RECORD_SCHEMA.names, columns, strict=True)
                ) | location | {"payload": None}
                offset += len(member)
        except ValueError as error:
            raise ValueError(f"{archive} at {offset}: {error}") from error


def _batch_index_entries(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(entries, lambda _: 1, _INDEX_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(chunk, _INDEX_SCHEMA)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    return _batch_index_entries(_write_pages(pages, folder, date, archive_bytes))


def _write_pages(
    pages: Iterator[dict], folder: str, date: str, archive_bytes: int
) -> Iterator[dict]:
    """Write pages to archives of about ``archive_bytes`` each and yield their index entries."""
    fs, path = _resolve_filesystem(folder)
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with fs.open_output_stream(f"{path}/{filename}", None, MAX_READ_BYTES) as file:
            for page in chain([first_page], pages):
                headers, payload = _build_warc_headers(page, date), page.pop("payload")
                record_type = headers["WARC-Type"]
                content = payload if record_type == "response" else b""
                length = file.write(
                    warc_format.encode_record(headers, content, len(payload))
                )
                yield page | {
                    "record_type": record_type,
                    "archive": filename,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= archive_bytes:
                    break


def _build_warc_headers(page: dict, date: str) -> dict[str, object]:
    digest = page["payload_digest"]
    original = page["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": warc_format.record_id(f"{date}/{digest}/{page['page_id']}"),
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if original is None or original["page_id"] == page["page_id"]:
        return headers
    return headers | {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_format.REVISIT_PROFILE,
        "WARC-Refers-To": warc_format.record_id(
            f"{date}/{digest}/{original['page_id']}"
        ),
        "WARC-Refers-To-Target-URI": warc_format.encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
