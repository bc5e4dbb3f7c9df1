"""Tests for per-document text statistics and boilerplate removal."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_as_dict, rows_of
from viewloom.llm import line_rules, queries

COUNT_COLUMNS = list(brute_force.text_counts(""))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.text("aaé#🎉   \n\n\r\t\xa0\x1c", max_size=60))
def test_counts_match_brute_force(text):
    assert (
        list(line_rules.measure(text.encode())[:5])
        == list(brute_force.text_counts(text).values())[:5]
    )


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(spark):
    menu = generate_text("menu", 40, per_line=40)
    bodies = [generate_text(n, 60) for n in range(80)]
    texts = [
        f"{menu}\n{body}\nPage {n}, COPYRIGHT 20{n:02}!"
        for n, body in enumerate(bodies[:11])
    ]
    texts += [f"{generate_text('few', 12)}\n{body}" for body in bodies[11:21]] + bodies[
        21:
    ]
    texts += [
        f"{menu}\n{generate_text('little', 39)}",
        *[generate_text("copied", 60)] * 20,
    ]
    sources = ["portal"] * len(texts) + ["blog"]
    texts.append(f"{menu}\n{generate_text('elsewhere', 12)}")
    actual = collect_as_dict(
        line_rules.apply_line_rules(documents(spark, texts, source=sources)),
        "doc_id",
        "text",
    )
    assert actual == {
        n: bodies[n] if n < 11 else text for n, text in enumerate(texts) if n != 80
    }


def test_small_hosts_use_relative_frequency_threshold(spark):
    texts = [f"{generate_text('footer', 12)}\n{generate_text(n, 60)}" for n in range(7)]
    docs = documents(spark, texts, source=["three"] * 3 + [None] * 4)
    removed = collect_as_dict(
        line_rules.evaluate_line_rules(docs), "doc_id", "removed_lines"
    )
    assert list(removed.values()) == [[]] * 3 + [[0]] * 4


def test_sample_counts_match_brute_force(spark, sample_dir, sample_documents):
    verdicts = queries.line_rule_verdicts(spark, sample_dir).toArrow()
    expected = [
        (doc["doc_id"], *brute_force.text_counts(doc["text"]).values())
        for doc in sample_documents
    ]
    assert rows_of(verdicts, "doc_id", *COUNT_COLUMNS) == expected
    outcomes = Counter(rows_of(verdicts, "base_failed", "kept"))
    assert (
        not outcomes[True, True]
        and outcomes[False, False] < 0.02 * outcomes[False, True]
    )


def test_preserves_edge_case_rows_unless_too_short(odd_docs):
    actual = line_rules.apply_line_rules(odd_docs).toArrow()
    assert actual.column_names == odd_docs.columns
    assert_extra_columns_preserved(actual)
    expected = [
        row[:2]
        for row in edge_case_rows()
        if not brute_force.text_counts(row[1])["base_failed"]
    ]
    assert Counter(rows_of(actual, "doc_id", "text")) == Counter(expected)


def test_empty_input_returns_empty_result(no_docs):
    assert line_rules.evaluate_line_rules(no_docs).isEmpty()
