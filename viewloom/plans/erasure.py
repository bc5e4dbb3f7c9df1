"""Apply user erasure requests to warehouse tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    explode_outer,
    flatten,
    isnull,
    lit,
    regexp_extract_all,
)

from viewloom.functions.keys import pseudonymise_id, surrogate_key
from viewloom.functions.text import trim_space
from viewloom.operators.joins import broadcast_if_small, lookup_join
from viewloom.session import run_in_parallel, create_literal_df, temporary_files
from viewloom.storage.runs import RunLog
from viewloom.storage.tables import Table
from viewloom.storage.warehouse import Warehouse

# Free-text columns in which any UUID may be a user id. The lookahead finds overlapping matches.
TEXT_COLUMNS = ("line_text", "bad_line", "record")
UUID_PATTERN = r"(?=(\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}))"

_REPORT_SCHEMA = "table_name string, rows_before long, rows_removed long, rows_after long, users_removed long"


class IncompleteErasureError(RuntimeError):
    """Raised when a table still references an erased user after being rewritten."""


def erase_users(
    warehouse: Warehouse,
    requests_df: DataFrame,
    cutoff_date: date,
    salt: str,
    log: RunLog,
    tables: Mapping[tuple[str, str], Table] | None = None,
) -> DataFrame:
    """Delete all rows for users whose request is undated or dated on or before ``cutoff_date``.

    Applies to ``tables``, or to all warehouse tables by default. Rows are matched on ``user_id``,
    ``user_fk``, a ``user_pseudonym`` derived with ``salt``, or an id in one of the
    ``TEXT_COLUMNS``. Each table is rewritten atomically and then verified, so an interrupted
    erasure is safe to rerun. The stored report contains only counts.

    Old table versions are deleted only if this run wrote them. The library never deletes data
    written by other runs: if such folders remain, the run is logged as failed, with their paths,
    until they have been purged.
    """
    tables = warehouse.tables() if tables is None else tables
    table_keys = [
        key for key, table in tables.items() if _identifiers(table.read()) is not None
    ]
    due_df = requests_df.filter(
        isnull("requested_on") | (col("requested_on") <= cutoff_date)
    )
    users_df = (
        due_df.select(trim_space("user_id").alias("user_id"))
        .filter("user_id != ''")
        .distinct()
    )
    ids_df = users_df.withColumns(
        {
            "user_fk": surrogate_key("user_id"),
            "user_pseudonym": pseudonymise_id("user_id", salt),
        }
    )
    ids_df = ids_df.select(explode(_identifiers(ids_df)).alias("identifier"), "user_id")

    with temporary_files(ids_df) as stored_ids_df:
        erasure_ids_df = broadcast_if_small(stored_ids_df)
        report = run_in_parallel(
            warehouse.spark,
            lambda key: _erase_from_table(warehouse, *key, tables[key], erasure_ids_df),
            table_keys,
        )
    paths_to_purge = [path for key in table_keys for path in tables[key].expire()]
    report_df = warehouse.publish(
        "audit", "erasures", create_literal_df(warehouse.spark, report, _REPORT_SCHEMA)
    )
    log.finish(
        not paths_to_purge,
        cut_off=cutoff_date,
        report=report,
        folders_to_purge=paths_to_purge,
    )
    return report_df


def _erase_from_table(
    warehouse: Warehouse, layer: str, name: str, table: Table, erasure_ids_df: DataFrame
) -> tuple:
    df = table.read()
    rows_before = rows_after = df.count()
    with temporary_files(_find_erased_user_matches(df, erasure_ids_df)) as matches_df:
        if user_count := matches_df.select("user_id").distinct().count():
            keyed_df = df.withColumn("_identifiers", _identifiers(df))
            retained_df = lookup_join(
                keyed_df, broadcast_if_small(matches_df), "_identifiers", "left_anti"
            )
            retained_df = retained_df.select(*df.columns)
            if table.partition_by:
                table.replace(retained_df)
            else:
                warehouse.publish(layer, name, retained_df)
            rows_after = table.read().count()
            if not _find_erased_user_matches(table.read(), erasure_ids_df).isEmpty():
                raise IncompleteErasureError(
                    f"{layer}.{name} still names an erased user"
                )
    return name, rows_before, rows_before - rows_after, rows_after, user_count


def _find_erased_user_matches(df: DataFrame, erasure_ids_df: DataFrame) -> DataFrame:
    """Return distinct (``_identifiers``, ``user_id``) pairs for rows referencing an erased user."""
    ids_df = df.select(_identifiers(df).alias("_identifiers"))
    exploded_df = ids_df.withColumn("identifier", explode_outer("_identifiers"))
    return (
        lookup_join(exploded_df, erasure_ids_df, "identifier", "inner")
        .select("_identifiers", "user_id")
        .distinct()
    )


def _identifiers(df: DataFrame) -> Column | None:
    """Return an array column of candidate user identifiers, or None if no column can hold one."""
    id_arrays = [
        regexp_extract_all(name, lit(UUID_PATTERN))
        for name in TEXT_COLUMNS
        if name in df.columns
    ]
    if "user_id" in df.columns:
        id_arrays.append(array(trim_space("user_id")))
    # Prefix derived keys with a space so they cannot collide with user ids, which are trimmed.
    derived_columns = (
        name for name in ("user_fk", "user_pseudonym") if name in df.columns
    )
    id_arrays += [array(concat(lit(" "), name)) for name in derived_columns]
    return (
        array_compact(flatten(array_compact(array(*id_arrays)))) if id_arrays else None
    )
