"""Tests for tokenisation, bin completion and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import edge_case_rows
from tests.support import rows_of
from viewloom.llm import bin_completion, packing, queries, tokens

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
    "é",
    "字",
    "1",
    "!",
    "🎉",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return tokens.encoder_for(Path(tokens.default_tokenizer_path()).read_text("utf-8"))


def expected_pieces(tokenizer, docs, capacity):
    pieces = Counter()
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece, (start, end) in enumerate(
            zip(boundaries, boundaries[1:], strict=False)
        ):
            pieces[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    return pieces


def sequence_lengths(packed, capacity):
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    actual = [ids.tolist() for ids in encoder.encode([text.encode() for text in texts])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encodes_full_text_for_special_tokens_long_words_and_other_tokenizers(name):
    tokenizer_json = (
        Path(tokens.default_tokenizer_path()).with_name(name).read_text("utf-8")
    )
    texts = ["a  <|endoftext|> b", "Plain text", "ab" * 20_000, ""]
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    actual = tokens.encoder_for(tokenizer_json).encode(
        [text.encode() for text in texts]
    )
    assert [ids.tolist() for ids in actual] == [
        reference_tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_bin_completion_finds_optimum_where_best_fit_does_not():
    rng, num_improved = random.Random(1), 0
    for _ in range(150):
        capacity = rng.choice([20, 51, 100])
        sizes = [
            rng.randint(capacity // 7, capacity * 5 // 9)
            for _ in range(rng.randint(1, 10))
        ]
        size_counts = np.bincount(sizes, minlength=capacity + 1)
        bins = bin_completion.pack_bins(size_counts, spare_steps=100_000)
        assert sorted(size for items in bins for size in items) == sorted(sizes)
        assert max(map(sum, bins)) <= capacity
        assert (
            bin_completion.lower_bound(size_counts)
            <= len(bins)
            == brute_force.optimal_bin_count(sizes, capacity)
        )
        num_improved += len(bins) < len(bin_completion.best_fit_decreasing(size_counts))
    assert num_improved


def test_generates_only_undominated_completions():
    size_counts = np.bincount([50, 30, 20, 24, 24, 10, 10], minlength=101)
    completions = [
        items for items in bin_completion.completions(size_counts, 100) if items
    ]
    assert completions == [(50, 30, 20), (50, 24, 24)]


def test_packs_within_one_sequence_per_pool_of_lower_bound_with_null_ids(spark):
    lengths = np.random.default_rng(0).integers(40, 260, 6000)
    pieces = pa.table(
        {
            "doc_id": [None] * 3000 + list(range(3000)),
            "piece": [0] * 6000,
            "length": lengths,
        }
    )
    seq_lengths = sequence_lengths(
        packing.pack_pieces(spark.createDataFrame(pieces), 512, 2000), 512
    )
    assert sum(seq_lengths) == lengths.sum()
    assert (
        len(seq_lengths)
        <= lengths.sum() / 512 + 3
        < len(bin_completion.best_fit_decreasing(np.bincount(lengths, minlength=513)))
    )


def test_sample_packing_is_lossless_and_near_optimal(
    spark, sample_dir, sample_documents, tokenizer
):
    packed = queries.packed_pieces(spark, sample_dir).toArrow()
    docs = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    assert Counter(rows_of(packed, *packed.column_names[:5])) == expected_pieces(
        tokenizer, docs, 2048
    )
    seq_lengths = sequence_lengths(packed, 2048)
    assert len(seq_lengths) < sum(seq_lengths) / 2048 + 2


def test_packs_each_edge_case_row_as_separate_document(odd_docs, tokenizer):
    packed = packing.pack_documents(odd_docs, 256)
    table = packed.toArrow()
    docs = [row[:2] for row in edge_case_rows()]
    assert Counter(rows_of(table, *table.column_names[:5])) == expected_pieces(
        tokenizer, docs, 256
    )
    assert all(
        zlib.crc32(np.array(ids, "<u4")) == crc
        for ids, crc in rows_of(table, "ids", "ids_crc32")
    )
    sequences = rows_of(packing.assemble_sequences(packed), "ids")
    assert sorted(len(ids) for (ids,) in sequences) == sorted(
        sequence_lengths(table, 256)
    )


def test_empty_input_returns_empty_result(no_docs):
    assert packing.pack_documents(no_docs).isEmpty()
