"""Strict, line-by-line parsing of feed files.

Spark's built-in readers can mask corrupt data: they accept ``22d`` as a number, ignore trailing
content after a JSON object, and cannot return the raw text of a line that fails later validation.
Files are therefore read as text, and each line is parsed independently against the feed's schema.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_csv,
    from_json,
    get,
    inline_outer,
    left,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    when,
)

from viewloom.sources.feeds import Feed

BYTE_ORDER_MARK = "\ufeff"

# Preserve null fields and microsecond precision in JSON.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# By default, the JSON parser rejects strings longer than 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_CSV_TEXT_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_CSV_PATTERNS_BY_TYPE = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)",
    "date": _DATE_PATTERN,
}
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?{_TIMEZONE_PATTERN}?\z"
)
_MINUTES_END_OFFSET = len("2025-01-01T00:00")
_STRICT_JSON_OPTIONS = UNLIMITED_STRING_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_RANDOM_SENTINEL = uuid.uuid4().hex


def parse_lines(feed: Feed, lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the feed's columns, preserving the other columns of ``lines_df``.

    Blank lines are dropped. Malformed lines produce null values, with the raw text in
    ``bad_line``. Supports both batch and streaming DataFrames.
    """
    line = col("line_text")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    lines_df = lines_df.withColumn("line_text", line_without_cr).filter(
        "trim(line_text) != ''"
    )
    parsed_df = (
        _parse_csv(feed, lines_df)
        if feed.file_format == "csv"
        else _parse_json(feed, lines_df)
    )
    passthrough_cols = [name for name in lines_df.columns if name != "line_text"]
    value_exprs = [f"if(is_valid, {name}, NULL) AS {name}" for name in feed.columns]
    return parsed_df.selectExpr(
        *value_exprs, *passthrough_cols, "if(is_valid, NULL, line_text) AS bad_line"
    )


def accepted_rows(feed: Feed, parsed_df: DataFrame) -> DataFrame:
    """Return the valid records in the schema of the feed's raw table."""
    return parsed_df.filter("bad_line IS NULL").select(*feed.columns, "ingestion_date")


def rejected_lines(feed: Feed, parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their source metadata."""
    return parsed_df.filter("bad_line IS NOT NULL").select(
        lit(feed.file_name).alias("file_name"),
        "source_file",
        col("bad_line").alias("line_text"),
        "ingestion_date",
    )


def drop_header_lines(lines_df: DataFrame) -> DataFrame:
    """Drop each file's first line from text reader output, regardless of its content.

    Lines are numbered within each file split, so large files stay distributed across tasks.
    """
    block = struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = lines_df.withColumns(
        {"block": block, "position": monotonically_increasing_id()}
    )
    row_number = F.row_number().over(Window.partitionBy("block").orderBy("position"))
    numbered_df = indexed_df.withColumn("position", row_number)
    return numbered_df.filter("position > 1 OR block.file_block_start > 0").select(
        *lines_df.columns
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    suffix = substr(text, lit(_MINUTES_END_OFFSET + 1))
    normalised = concat(
        left(text, lit(_MINUTES_END_OFFSET)),
        when(suffix.startswith(":"), "").otherwise(":00"),
        suffix,
        when(suffix.rlike("[Z+-]"), "").otherwise("Z"),
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), normalised.try_cast("timestamp"))


def _expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The generator prevents re-parsing for each filter."""
    return df.select("*", inline_outer(array(struct_col)))


def _parse_csv(feed: Feed, lines_df: DataFrame) -> DataFrame:
    field_patterns = [
        (
            _CSV_TEXT_PATTERN
            if dtype == "string"
            else '(?:{0}|"(?:{0})?")?'.format(_CSV_PATTERNS_BY_TYPE[dtype])
        )
        for dtype in feed.columns.values()
    ]
    is_well_formed = col("line_text").rlike(rf"\A{','.join(field_patterns)}\z")
    options = {"escape": '"', "columnNameOfCorruptRecord": "unreadable"}
    record = from_csv("line_text", f"{feed.record_schema}, unreadable string", options)
    # Parse only well-formed lines: a line with thousands of commas would fail the task.
    records_df = _expand_struct(
        lines_df, struct(when(is_well_formed, record).alias("record"))
    )
    is_valid = "record IS NOT NULL AND record.unreadable IS NULL"
    return records_df.selectExpr("*", "record.*", f"{is_valid} AS is_valid")


def _parse_json(feed: Feed, lines_df: DataFrame) -> DataFrame:
    # Wrap the line in an array between two sentinels to verify that it is exactly one JSON value.
    # Input cannot forge the random sentinel, so closing or reopening the array is detected.
    sentinel = f'{{"{feed.id_column}": "{_RANDOM_SENTINEL}"}}'
    fields_ddl = ", ".join(
        f"{name}: {'string' if dtype == 'timestamp' else dtype}"
        for name, dtype in feed.columns.items()
    )
    envelope = from_json(
        concat(lit(f'{{"items": [{sentinel}, '), "line_text", lit(f", {sentinel}]}}")),
        f"items array<struct<{fields_ddl}>>, unreadable string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "unreadable"},
    )
    records_df = _expand_struct(lines_df, envelope).withColumn(
        "record", get("items", 1)
    )
    is_valid = expr("unreadable IS NULL AND size(items) = 3 AND record IS NOT NULL")
    for sentinel_index in (0, 2):
        is_valid &= get("items", sentinel_index)[feed.id_column].eqNullSafe(
            _RANDOM_SENTINEL
        )
    values = {name: col(f"record.{name}") for name in feed.columns}
    for name in feed.columns_of_type("timestamp"):
        is_valid &= values[name].isNull() | col(name).isNotNull()
        values[name] = parse_timestamp(values[name])
    typed_record = struct(*(value.alias(name) for name, value in values.items()))
    return _expand_struct(records_df, typed_record).withColumn("is_valid", is_valid)
