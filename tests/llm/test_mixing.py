"""Tests for source mixing: per-source targets, exact word budgets and epochs."""

from collections import Counter

import pytest

from tests.llm.brute_force import split_words
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    run_sql_definition,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, get_executed_plan, rows_of
from viewloom.llm import frames, mixing, queries


def sampled_words_per_source(plan):
    word_counts = Counter()
    for source, num_words in rows_of(plan, "source", "taken"):
        word_counts[source] += num_words
    return word_counts


def test_iteratively_redistributes_excess_budget_of_small_sources(spark):
    # Splitting 1,000 words 5:2:1 allocates 625 to "a", above its cap of 60. Redistributing the
    # excess allocates 627 to "b", above its cap of 540.
    sources = ["a"] * 2 + ["b"] * 18 + [None] * 80
    plan = mixing.plan_mix(
        documents(spark, [generate_text(n, 10) for n in range(100)], source=sources),
        (5, 2, 1),
    )
    assert not any(
        keyword in get_executed_plan(plan) for keyword in ("Python", "Arrow", "Pandas")
    )
    plan = plan.toArrow()
    assert dict(rows_of(plan, "source", "target")) == {"a": 60, "b": 540, None: 400}
    assert Counter(rows_of(plan, "source", "taken")) == {
        ("a", 30): 2,
        ("b", 30): 18,
        (None, 10): 40,
        (None, 0): 40,
    }


def test_sample_meets_exact_budgets_regardless_of_partitioning(
    spark, sample_dir, set_conf
):
    plan = queries.source_mix(spark, sample_dir).toArrow()
    assert_same_rows(
        plan.drop(["taken", "source"]), run_sql_definition(sample_dir, "source_targets")
    )
    assert sampled_words_per_source(plan) == {
        name: int(target + 0.5) for name, target in rows_of(plan, "source", "target")
    }
    rows = rows_of(plan, "source", "size", "taken")
    assert all(taken <= 3 * size for _, size, taken in rows)
    assert (
        max(Counter(source for source, size, taken in rows if taken % size).values())
        == 1
    )
    set_conf("spark.sql.shuffle.partitions", "13")
    assert_same_rows(queries.source_mix(spark, sample_dir), plan)


def test_mixed_edge_case_rows_match_planned_word_counts(odd_docs):
    sizes = Counter()
    for _, text, _, source, _ in edge_case_rows():
        sizes[source] += len(split_words(text))
    mixed = mixing.mix_sources(odd_docs, {"a": 1, None: 1}, share=0.5).toArrow()
    assert_extra_columns_preserved(mixed, replaced=["epoch"])
    word_counts = Counter()
    for source, text in rows_of(mixed, "source", "text"):
        word_counts[source] += len(split_words(text))
        assert any(row[1] and row[1].startswith(text) for row in edge_case_rows())
    assert word_counts == {
        None: 3 * sizes[None],
        "a": int(sizes.total() / 2 - 3 * sizes[None] + 0.5),
    }


def test_heavily_duplicated_row_spans_multiple_range_partitions(
    spark, monkeypatch, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_stored = frames.stored
    range_sizes = Counter()

    def store_and_record_sizes(df):
        df = original_stored(df)
        range_sizes.update(rows_of(df, "range"))
        return df

    monkeypatch.setattr(frames, "stored", store_and_record_sizes)
    docs = spark.range(2000).selectExpr(
        "7L AS doc_id", "'a b c' AS text", "'web' AS source"
    )
    plan = mixing.plan_mix(docs, {"web": 1}, share=1 / 3)
    assert Counter(rows_of(plan, "taken")) == {(3,): 666, (2,): 1, (0,): 1333}
    assert range_sizes.total() == 2000 and max(range_sizes.values()) < 1000


def test_empty_input_returns_empty_result(no_docs):
    assert mixing.mix_sources(no_docs, (5, 2, 1)).isEmpty()


def test_rejects_negative_weights(odd_docs):
    with pytest.raises(ValueError, match="weights"):
        mixing.plan_mix(odd_docs, (1, -1))
