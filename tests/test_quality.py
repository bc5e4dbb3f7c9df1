"""Tests for data quality checks: failure counts, audit and quarantine tables, and run status."""

import json
import math
from collections import Counter

import pytest

from tests.support import (
    collect_as_dict,
    sql_definition_rows,
    make_episode,
    rows_of,
    session,
    make_user,
    write_tables,
)
from viewloom.quality import queries, rules
from viewloom.workspace import get_session_warehouse


def test_each_rule_type_counts_failing_rows(spark):
    rows = [
        ("a", 1.0),
        ("a", 0.0),
        ("l'île", 70.0),
        ("A", math.nan),
        (None, None),
        (None, 71.0),
    ]
    models = {
        "child": spark.createDataFrame(rows, "name string, number double"),
        "parent": spark.createDataFrame([("a",), ("a",), (None,)], "name string"),
    }
    child_rules = [
        *rules.not_null("name"),
        *rules.unique("name"),
        rules.accepted_values("name", ["a", "l'île"]),
        rules.accepted_range("number", 1, 70),
        rules.positive_values("number"),
        rules.relationships("name", "parent", "name"),
    ]
    expected = {
        "not_null": 2,
        "unique": 2,
        "accepted_values": 1,
        "accepted_range": 3,
        "positive_values": 2,
        "relationships": 2,
    }
    suite = {"child": child_rules}
    assert (
        collect_as_dict(
            rules.count_failures(models, suite), "test_name", "failing_rows"
        )
        == expected
    )
    failure_counts_df = (
        rules.failing_records(models, suite).groupBy("test_name").count()
    )
    assert collect_as_dict(failure_counts_df, "test_name", "count") == expected


@pytest.mark.parametrize(
    "query, name, size",
    [
        (queries.staging_test_suite, "staging", 47),
        (queries.base_test_suite, "base", 57),
        (queries.mart_test_suite, "marts", 61),
    ],
    ids=["staging", "base", "marts"],
)
def test_suite_runs_every_test_and_records_failure(spark, messy_dir, query, name, size):
    assert query(spark, messy_dir).count() == size
    warehouse = get_session_warehouse(spark)
    assert warehouse.table("audit", f"{name}_test_results").read().count() == size
    assert warehouse.runs(f"{name}_tests")[-1].status() == "failed"


def test_failing_records_are_stored_in_full_and_partitioned_by_test(spark, messy_dir):
    queries.failing_test_rows(spark, messy_dir)
    table = get_session_warehouse(spark).table("audit", "failing_records")
    stored_rows = rows_of(
        table.read(["base_users.age.accepted_range"]), "record_id", "record"
    )
    users_by_id = {
        row["user_id"]: row for row in sql_definition_rows(messy_dir, "base_users")
    }
    assert len(stored_rows) == sum(
        not 13 <= u["age"] <= 70 for u in users_by_id.values() if u["age"] is not None
    )
    for user_id, record in stored_rows:
        assert json.loads(record) == json.loads(
            json.dumps(users_by_id[user_id], default=str)
        )


def test_dropped_log_rows_are_quarantined_with_raw_values(spark, tmp_path):
    logs = [
        session("s1"),
        session("s1"),
        session(" s1", "2025-10-01 10:00"),
        session(None),
    ]
    logs += [
        session("s2", seconds=math.nan),
        session("s3", user_id="nobody"),
        session("s4", None),
    ]
    tables = {
        "raw_users": [make_user("u1")],
        "raw_contents": [make_episode("e1")],
        "raw_viewing_logs": logs,
    }
    queries.viewing_log_reconciliation(spark, write_tables(tmp_path, **tables))
    quarantined_df = (
        get_session_warehouse(spark).table("quarantine", "dropped_viewing_logs").read()
    )
    assert Counter(rows_of(quarantined_df, "session_id", "outcome")) == {
        ("s1", "superseded"): 1,
        (" s1", "superseded"): 1,
        (None, "no_session_id"): 1,
        ("s2", "bad_duration"): 1,
        ("s3", "unknown_user"): 1,
        ("s4", "outside_calendar"): 1,
    }


@pytest.mark.parametrize(
    "data, status", [("sample_dir", "failed"), ("messy_dir", "succeeded")]
)
def test_completeness_check_fails_only_if_feed_is_missing_on_latest_day(
    spark, request, data, status
):
    assert not queries.missing_feeds(spark, request.getfixturevalue(data)).isEmpty()
    assert get_session_warehouse(spark).runs("feed_completeness")[-1].status() == status
