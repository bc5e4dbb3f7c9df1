"""Tests for suffix arrays, maximal repeats and substring deduplication."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import rows_of
from viewloom.llm import anchors, queries, repeats
from viewloom.llm.suffix_array import EnhancedSuffixArray

TEXTS_STRATEGY = st.lists(
    st.text("ab\0", min_size=1, max_size=25).map(str.encode), min_size=1, max_size=4
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_suffix_array_maximal_repeats_match_brute_force(texts, min_length):
    index = EnhancedSuffixArray(texts, [False] * len(texts))
    actual = {}
    for repeat in index.maximal_repeats(min_length):
        text_ids, offsets, _ = index.locate(index.suffixes[repeat.low : repeat.high])
        passage = texts[text_ids[0]][offsets[0] : offsets[0] + repeat.length]
        assert passage not in actual
        actual[passage] = set(zip(text_ids.tolist(), offsets.tolist(), strict=True))
    assert actual == brute_force.maximal_repeats(texts, min_length)


@pytest.mark.parametrize(
    ("width", "anchor_width"), [(1, 1), (6, 3), (40, 20), (40, 37), (40, 40)]
)
def test_anchor_runs_cover_each_window_once_with_consistent_anchors(
    width, anchor_width
):
    rng = random.Random(width)
    chunks = [rng.randbytes(rng.randint(1, 60)) for _ in range(6)] + [b"a" * 700]
    texts = [b"".join(rng.choices(chunks, k=20)).ljust(width) for _ in range(5)] + [
        b"z" * width
    ]
    anchor_by_window, positions = {}, []
    for text_id, run_start, window_count, anchor, _ in zip(
        *anchors.find_anchor_runs(texts, width, anchor_width), strict=True
    ):
        for start in range(run_start, run_start + window_count):
            assert (
                anchor_by_window.setdefault(
                    texts[text_id][start : start + width], anchor
                )
                == anchor
            )
            positions.append((text_id, start))
    assert positions == [
        (n, offset)
        for n, text in enumerate(texts)
        for offset in range(len(text) - width + 1)
    ]


def test_removal_is_exact_on_skewed_periodic_and_near_duplicate_texts(spark):
    rng = random.Random(3)
    passage = generate_text("passage", 25)
    page = generate_text("page", 120)
    texts = [
        f"{generate_text(n, 9)} {passage} {generate_text(-n - 1, 9)}"
        for n in range(300)
    ]
    texts += [page] * 70 + [
        page[:pos] + "#" + page[pos + 1 :] for pos in rng.sample(range(700), 80)
    ]
    texts += [
        "a" * 70_000,
        "a" * 100,
        "a" * 99,
        "xy" * 51,
        "é" * 49 + "zz",
        generate_text("twice", 30) * 2,
    ]
    texts += [
        generate_text("long", 12_000),
        f"{generate_text('long', 12_000)[20_000:]} and more",
    ]
    rng.shuffle(texts)
    result = repeats.remove_repeats(documents(spark, texts), group_bytes=4000)
    actual = [
        (kept_bytes, [(span["start"], span["length"]) for span in spans])
        for _, kept_bytes, spans in rows_of(
            result, "doc_id", "kept_bytes", "removed_spans"
        )
    ]
    assert actual == brute_force.remove_repeated_spans(
        [text.encode() for text in texts], 100
    )


def test_groups_stay_within_byte_limit_for_frequent_passage(spark):
    texts = [
        f"{generate_text(n, 20)} {generate_text('hot', 12)} {generate_text(-n - 1, 20)}"
        for n in range(600)
    ]
    docs_df = documents(spark, texts).selectExpr(
        "doc_id AS doc", "0L AS twin", "binary(text) AS content"
    )
    segments_df = anchors.find_candidate_segments(
        docs_df, sum(map(len, texts)), 100, group_bytes=3000
    )
    group_sizes = defaultdict(int)
    for route, content in set(rows_of(segments_df, "route", "content")):
        group_sizes[route] += len(content)
    assert 0 < max(group_sizes.values()) <= 3000


def test_repeat_groups_include_non_adjacent_occurrences(spark):
    inner = generate_text("inner", 40)
    outer = generate_text("outer", 60)
    texts = [
        f"1{inner}{outer}5",
        f"22{inner}6",
        f"333{inner}{outer}7",
        f"4{inner}8{inner}9",
    ]
    frequent_text = generate_text("hot", 80)
    long_text = generate_text("long", 8000)
    texts += [f"{chr(n)}{frequent_text}{chr(n)}" for n in range(58, 128)] + [
        long_text,
        f"+{long_text}",
    ]
    groups = defaultdict(set)
    for repeat_id, length, *position in rows_of(
        repeats.maximal_repeats(documents(spark, texts))
    ):
        groups[repeat_id, length].add(tuple(position))
    inner_size = len(inner.encode())
    assert {length: positions for (_, length), positions in groups.items()} == {
        inner_size: {(0, 1), (1, 2), (2, 3), (3, 1), (3, inner_size + 2)},
        inner_size + len(outer.encode()): {(0, 1), (2, 3)},
        len(frequent_text.encode()): {(n, 1) for n in range(4, 74)},
        len(long_text.encode()): {(74, 0), (75, 1)},
    }


def test_repeat_groups_are_maximal_for_frequent_and_nested_passages(spark):
    rng = random.Random(5)
    frequent_text = generate_text("hot", 25)
    passages = [
        frequent_text,
        *(generate_text(f"part {n}", rng.randint(8, 40)) for n in range(25)),
    ]
    texts = [" ".join(rng.choices(passages, k=5)) for _ in range(40)]
    texts += [
        f"{generate_text(n, 4)} {frequent_text} {generate_text(-n - 1, 4)}"
        for n in range(70)
    ]
    long_text = f"{generate_text('head', 900)} {frequent_text} {texts[0]} {generate_text('tail', 900)}"
    page_boundary_text = f"{rng.randbytes(16_370).hex()} {frequent_text} "
    texts += [
        long_text,
        f"<{long_text}>",
        f"<{long_text}>{generate_text('end', 20)}",
        f"<{long_text}>{generate_text('end', 20)}",
    ]
    texts += [page_boundary_text]
    groups = defaultdict(set)
    for repeat_id, length, *position in rows_of(
        repeats.maximal_repeats(documents(spark, texts))
    ):
        groups[repeat_id, length].add(tuple(position))

    texts, substrings, duplicate_positions = (
        [text.encode() for text in texts],
        [],
        set(),
    )
    for (_, length), positions in groups.items():
        (doc_id, start), *later_occurrences = sorted(positions)
        substrings.append(texts[doc_id][start : start + length])
        pattern = re.compile(b"(?=%b)" % re.escape(substrings[-1]))
        assert positions == {
            (n, match.start())
            for n, text in enumerate(texts)
            for match in pattern.finditer(text)
        }
        assert len({texts[n][:offset][-1:] or n for n, offset in positions}) > 1
        assert (
            len({texts[n][offset + length :][:1] or n for n, offset in positions}) > 1
        )
        duplicate_positions |= {
            (n, pos)
            for n, offset in later_occurrences
            for pos in range(offset, offset + length)
        }
    assert len(set(substrings)) == len(substrings) and {
        long_text.encode(),
        texts[-2],
    } <= set(substrings)
    assert duplicate_positions == {
        (n, pos)
        for n, (_, spans) in enumerate(brute_force.remove_repeated_spans(texts, 100))
        for start, length in spans
        for pos in range(start, start + length)
    }


def test_removal_matches_brute_force_on_sample(spark, sample_dir, sample_documents):
    texts = [doc["text"].encode() for doc in sample_documents]
    expected = [
        (
            doc["doc_id"],
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, text, (kept_bytes, spans) in zip(
            sample_documents,
            texts,
            brute_force.remove_repeated_spans(texts, 100),
            strict=True,
        )
    ]
    assert np.count_nonzero([row[2] for row in expected]) > 50
    assert rows_of(queries.repeat_removal(spark, sample_dir)) == expected


def test_deduplication_preserves_edge_case_rows_and_first_occurrence(odd_docs):
    result = repeats.deduplicate_substrings(odd_docs).toArrow()
    assert result.column_names == odd_docs.columns
    assert_extra_columns_preserved(result)
    shared_text = edge_case_rows()[0][1]
    expected = [
        (doc_id, text if doc_id == 1 else text and text.replace(shared_text, ""))
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert sorted(rows_of(result, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )


def test_edge_case_rows_share_one_repeat_group(odd_docs):
    actual = rows_of(repeats.maximal_repeats(odd_docs), "length", "doc_id")
    size = len(edge_case_rows()[0][1].encode())
    assert len(actual) == 4 and set(actual) == {
        (size, doc_id) for doc_id in (1, 2, 2**62, None)
    }


def test_removing_part_of_multibyte_character_leaves_valid_utf8():
    assert repeats._remaining_text("aéb".encode(), [[0, 2]]) == "b"


def test_empty_input_produces_no_repeats(no_docs):
    assert repeats.remove_repeats(no_docs).isEmpty()
    assert repeats.maximal_repeats(no_docs).isEmpty()
