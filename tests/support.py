"""Test helpers for building small input tables and comparing results."""

import math
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import viewloom
from viewloom.definitions import sql_definition
from viewloom.sources.dataset import SCHEMAS

TODAY = date(2025, 11, 30)
PACKAGE = Path(viewloom.__file__).parent

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def make_episode(content_id, **overrides):
    return {
        "content_id": content_id,
        "title": f"Title of {content_id}",
        "series_name": "Renard",
        "season_number": 1,
        "episode_number": 1,
        "genre": "Aventure",
        "target_age_group": "6-8 ans",
        "production_type": "Original",
        "release_date": date(2025, 1, 1),
        "duration_minutes": 10.0,
        "production_cost_euros": 1000.0,
        "ingestion_date": TODAY,
    } | overrides


def make_user(user_id, **overrides):
    return {
        "user_id": user_id,
        "registration_date": date(2025, 1, 1),
        "country": "FR",
        "age": 14.0,
        "subscription_type": "Gratuit",
        "ingestion_date": TODAY,
    } | overrides


def session(session_id, start="2025-11-01 10:00", seconds=600.0, **overrides):
    return {
        "session_id": session_id,
        "user_id": "u1",
        "content_id": "e1",
        "start_timestamp": start and at(start),
        "end_timestamp": start and at(start) + timedelta(minutes=10),
        "watch_duration_seconds": seconds,
        "device_type": "pc",
        "os": "linux",
        "ingestion_date": TODAY,
    } | overrides


def make_mention(mention_id, text="On regarde", **overrides):
    return {
        "mention_id": mention_id,
        "content_id": "e1",
        "content_title_mentioned": "Title of e1",
        "platform": "TikTok",
        "author_id": "a1",
        "mention_text": text,
        "likes_count": 1,
        "shares_count": 0,
        "publication_timestamp": at("2025-11-01 12:00"),
        "ingestion_date": TODAY,
    } | overrides


def write_tables(folder, **tables):
    """Write Parquet tables to ``folder`` for ``Dataset`` to read. Omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        fields = [column.split() for column in schema_ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(folder, statement):
    """Run a DuckDB statement on the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def sql_definition_rows(folder, name):
    """Run the named SQL definition and return its rows as dictionaries."""
    return run_sql(folder, sql_definition(name)).to_pylist()


def rows_of(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples. Timestamps are timezone-aware."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def collect_as_dict(result, key_column, value_column):
    return dict(rows_of(result, key_column, value_column))


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def exact_pagerank(nodes, edges):
    """Compute PageRank by solving the linear system directly."""
    node_index = {node: index for index, node in enumerate(nodes)}
    node_count = len(nodes)
    adjacency = np.zeros((node_count, node_count))
    for source, target, weight in edges:
        adjacency[node_index[target], node_index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(node_count) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(node_count, 0.15 / node_count))
        )
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final adaptive physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


def _column_types(table):
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row):
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, (float, type(None)))
    ]
    null_mask = [value is None for value in row]
    return (
        null_mask,
        exact_values,
        [f"{value:.6e}" for value in row if isinstance(value, float)],
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
