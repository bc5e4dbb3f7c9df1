"""Tests for Golay bucket keys, SimHash fingerprints and near-duplicate grouping."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_as_dict, rows_of
from viewloom.llm import golay, queries, simhash
from viewloom.llm.components import connected_components, find_local_roots


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def partition(labels):
    groups = defaultdict(set)
    for member, label in labels.items():
        groups[label].add(member)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def test_every_word_decodes_to_one_or_six_codewords():
    words = np.random.default_rng(0).integers(0, 1 << golay.WORD_BITS, 20_000)
    positions, indices = golay.nearby_codewords(words)
    assert set(np.bincount(positions)) == {1, 6}
    shifted = indices << golay.CHECK_BITS
    assert (
        np.bitwise_count((shifted | golay.syndromes(shifted)) ^ words[positions]).max()
        == 4
    )


@pytest.mark.parametrize("seed", range(5))
def test_fingerprints_within_hamming_distance_three_share_bucket_key(seed):
    base_fingerprint = random.Random(seed).getrandbits(64)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    fingerprints = to_signed_int64([base_fingerprint ^ mask for mask in flip_masks])
    keys = pa.Table.from_batches(
        simhash._generate_bucket_keys(pa.record_batch({"fingerprint": fingerprints}))
    )
    buckets = keys["bucket"].to_numpy()
    members = keys["fingerprint"].to_numpy()
    assert set(members[np.isin(buckets, buckets[members == fingerprints[0]])]) == set(
        fingerprints
    )


@pytest.mark.parametrize(
    "text",
    ["", "a", "A\tb", "É é\xa0e  x\x1cy", "a b c a b c", generate_text(1, 70_000)],
    ids=len,
)
def test_simhash_matches_reference_implementation(text):
    assert simhash.simhash(text.encode()) % 2**64 == brute_force.fingerprint(text)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 30)
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(2, 6)))
        for _ in range(700)
    }
    fingerprints = dict(
        zip(to_signed_int64(list(fingerprints)).tolist(), fingerprints, strict=True)
    )
    df = spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)}))
    actual = collect_as_dict(
        simhash.link_fingerprints(df, bucket_limit=60), "fingerprint", "root"
    )
    assert partition(actual) == partition(brute_force.min_id_by_component(fingerprints))


def test_connected_components_merges_long_chains_across_partitions(spark):
    source_nodes = np.random.default_rng(2).permutation(
        [n for n in range(3000) if n % 1000 != 999]
    )
    edges = pa.concat_tables(
        find_local_roots(chunk, chunk + 1) for chunk in np.array_split(source_nodes, 7)
    )
    actual = collect_as_dict(
        connected_components(spark.createDataFrame(edges), links_per_part=500),
        "node",
        "root",
    )
    assert partition(actual) == {frozenset(range(n, n + 1000)) for n in (0, 1000, 2000)}


def test_simhash_groups_match_brute_force_on_sample(
    spark, sample_dir, sample_documents
):
    fingerprints = {
        doc["doc_id"]: brute_force.fingerprint(doc["text"]) for doc in sample_documents
    }
    labels = brute_force.min_id_by_component(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", labels[doc_id])
        for doc_id in fingerprints
    ]
    assert partition(labels)
    assert rows_of(queries.simhash_groups(spark, sample_dir)) == expected


def test_deduplication_keeps_one_edge_case_row_per_group(odd_docs):
    deduplicated = simhash.drop_near_duplicates(odd_docs).toArrow()
    assert deduplicated.column_names == odd_docs.columns
    assert_extra_columns_preserved(deduplicated)
    assert rows_of(deduplicated, "doc_id") == [
        (doc_id,) for doc_id in (-9, 1, 3, 6, 7, 7, 2**62, None)
    ]
    assert (None, edge_case_rows()[9][1]) in rows_of(deduplicated, "doc_id", "text")


def test_empty_input_produces_no_groups(no_docs):
    assert simhash.near_duplicate_groups(no_docs).isEmpty()
