"""Declarative data tests, evaluated together rather than one job per test."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json

from viewloom.operators.joins import broadcast_if_small, lookup_join, union_all
from viewloom.session import through_files
from viewloom.sources.parsing import LOSSLESS_JSON_OPTIONS

TEST_KEY = ["model", "column_name", "test_name"]


@dataclass(frozen=True)
class Rule:
    """A data quality test on one column. Nulls fail only ``not_null``.

    Row-level tests set ``violation`` to a SQL predicate that matches failing rows. Key tests check
    referential integrity against the ``parent`` (model, column), or uniqueness if it is unset.
    """

    column: str
    test_name: str
    violation: str | None = None
    parent: tuple[str, str] | None = None


# Maps each model name to its rules.
Suite = Mapping[str, Sequence[Rule]]


def not_null(*columns: str) -> list[Rule]:
    """Require each column to be non-null."""
    return [Rule(column, "not_null", f"{column} IS NULL") for column in columns]


def unique(*columns: str) -> list[Rule]:
    """Require each column to be unique on its own. Every row with a duplicated value fails."""
    return [Rule(column, "unique") for column in columns]


def accepted_values(column: str, values: Iterable[str]) -> Rule:
    """Require the column to match one of ``values`` exactly."""
    return Rule(
        column,
        "accepted_values",
        f"{column} NOT IN ({', '.join(map(_quote_sql_string, values))})",
    )


def accepted_range(column: str, min_value: float, max_value: float) -> Rule:
    """Require the column to be within the inclusive bounds. NaN fails."""
    return Rule(
        column, "accepted_range", f"{column} NOT BETWEEN {min_value} AND {max_value}"
    )


def positive_values(column: str) -> Rule:
    """Require the column to be greater than zero. NaN fails."""
    return Rule(column, "positive_values", f"{column} <= 0 OR isnan({column})")


def relationships(column: str, parent_model: str, parent_column: str) -> Rule:
    """Require every value of the column to exist in the parent column."""
    return Rule(column, "relationships", parent=(parent_model, parent_column))


def count_failures(models: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return one row per test with ``failing_rows``, ``passed`` and ``tested_rows``.

    Regardless of its number of tests, a model is scanned twice: once to count all row-level
    violations, and once for the keys of its ``unique`` and ``relationships`` tests.
    """
    failure_counts = [
        _count_row_failures(models[name], name, rules) for name, rules in suite.items()
    ]
    if any(rule.violation is None for rules in suite.values() for rule in rules):
        failure_counts.append(_count_key_failures(models, suite))
    return (
        union_all(failure_counts)
        .groupBy(*TEST_KEY)
        .agg(
            expr("sum(failures) AS failing_rows"),
            expr("sum(failures) = 0 AS passed"),
            expr("max(row_count) AS tested_rows"),
        )
    )


def failing_records(models: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return each test's failing records as JSON, with their first column as ``record_id``."""
    return union_all(
        _find_failing_records(models, name, rules) for name, rules in suite.items()
    )


def _count_row_failures(
    df: DataFrame, model_name: str, rules: Sequence[Rule]
) -> DataFrame:
    """Count row-level failures in one aggregation. Key tests get zero so every test has a row."""
    counts_sql = ", ".join(
        f"struct({_test_key_sql(model_name, rule)}, count_if({rule.violation or 'false'}) AS failures)"
        for rule in rules
    )
    totals = df.selectExpr(f"array({counts_sql}) AS counts", "count(*) AS row_count")
    return totals.selectExpr("inline(counts)", "row_count")


def _count_key_failures(models: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Count failures for all key tests in one aggregation over child and parent values.

    This avoids joins, and skewed keys are partially aggregated before the shuffle.
    """
    key_tests = [
        (name, rule)
        for name, rules in suite.items()
        for rule in rules
        if not rule.violation
    ]
    key_exprs_by_model: dict[str, list[str]] = {}
    for test_index, (name, rule) in enumerate(key_tests):
        key_sources = [(name, rule.column, 1)] + (
            [(*rule.parent, 0)] if rule.parent else []
        )
        for model_name, column, is_tested in key_sources:
            key_expr = f"struct({test_index} AS test, string({column}) AS value, {is_tested} AS tested)"
            key_exprs_by_model.setdefault(model_name, []).append(key_expr)
    key_values = union_all(
        models[model_name].selectExpr(f"inline(array({', '.join(key_exprs)}))")
        for model_name, key_exprs in key_exprs_by_model.items()
    )
    test_keys_sql = ", ".join(
        f"struct({_test_key_sql(name, rule)})" for name, rule in key_tests
    )
    return (
        key_values.filter("value IS NOT NULL")
        .groupBy("test", "value")
        .agg(expr("sum(tested) AS failures"), expr("min(tested) = 0 AS has_parent"))
        .selectExpr(
            f"array({test_keys_sql})[test] AS identity", "failures", "has_parent"
        )
        .filter("if(identity.test_name = 'unique', failures > 1, NOT has_parent)")
        .selectExpr("identity.*", "failures", "0L AS row_count")
    )


def _find_failing_records(
    models: Mapping[str, DataFrame], model_name: str, rules: Sequence[Rule]
) -> DataFrame:
    df = flagged_df = models[model_name]
    failure_exprs = []
    for rule_index, rule in enumerate(rules):
        violation = rule.violation
        if violation is None:
            violation = f"_fails_{rule_index}"
            # Write to files for accurate size statistics, so that a small set of values is
            # broadcast and the records are not shuffled.
            violating_df = broadcast_if_small(
                through_files(_find_violating_values(models, df, rule))
            )
            violating_df = violating_df.withColumn(violation, lit(True))
            flagged_df = lookup_join(flagged_df, violating_df, rule.column, "left")
        failure_exprs.append(
            f"if({violation}, struct({_test_key_sql(model_name, rule)}), NULL)"
        )
    exploded_df = flagged_df.selectExpr(
        *df.columns, f"explode(array({', '.join(failure_exprs)})) AS _test"
    )
    return exploded_df.filter("_test IS NOT NULL").select(
        "_test.*",
        col(df.columns[0]).cast("string").alias("record_id"),
        to_json(struct(*df.columns), LOSSLESS_JSON_OPTIONS).alias("record"),
    )


def _find_violating_values(
    models: Mapping[str, DataFrame], df: DataFrame, rule: Rule
) -> DataFrame:
    value_counts = df.filter(f"{rule.column} IS NOT NULL").groupBy(rule.column).count()
    if rule.parent is None:
        return value_counts.filter("count > 1").select(rule.column)
    parent_model, parent_column = rule.parent
    parent_keys = (
        models[parent_model].select(col(parent_column).alias(rule.column)).distinct()
    )
    return value_counts.select(rule.column).join(parent_keys, rule.column, "left_anti")


def _test_key_sql(model_name: str, rule: Rule) -> str:
    values = (model_name, rule.column, rule.test_name)
    return ", ".join(
        f"{_quote_sql_string(value)} AS {name}" for name, value in zip(TEST_KEY, values)
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
