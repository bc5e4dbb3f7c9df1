"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint is treated as four 16-bit blocks in cyclic order. For each block, the next 23 bits are
decoded to the indices of nearby Golay codewords, and each index is combined with the block to form
a bucket key: about 21 keys of 28 bits in total. Three differing bits leave at least one block
unchanged. If the segment after that block contains all three, they fall in the next two blocks, so
another unchanged block is followed by at most two of them, which decoding tolerates. Near-duplicate
fingerprints therefore always share a key.

Fingerprints are deduplicated before the search. Candidate pairs for a key are generated and
verified within a task, which emits one row per linked fingerprint rather than per pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
)

from viewloom.llm import golay
from viewloom.llm.arrays import runs, is_run_start
from viewloom.llm.components import (
    LINKS_SCHEMA,
    LINKS_PER_PARTITION,
    connected_components,
    find_local_roots,
)
from viewloom.llm.frames import (
    left_join_results,
    document_key,
    unique_column_name,
    partition_count,
    stored,
    materialise_with_count,
    to_utf8_bytes,
)
from viewloom.llm.tasks import (
    map_batches,
    map_partitions_by_key,
    make_arrow_udf,
    repartition_if_small,
)
from viewloom.operators.joins import lookup_join, union_all

HASH_SEED = 42
MAX_HAMMING_DISTANCE = 3
NUM_BLOCKS = MAX_HAMMING_DISTANCE + 1
BLOCK_BITS = 64 // NUM_BLOCKS
BUCKET_LIMIT = 4096
KEYS_PER_PARTITION = 1_000_000

_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased. A bit is 1 if it is set in the XXH64 hash of more than half the
    word shingles, including duplicates. Text with fewer than ``shingle_words`` words forms a single
    shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Text that is null or has no
    words has fingerprint 0. Duplicate rows and null ids are linked as usual, but ``component_id``
    is null only if every id in the component is null. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, and
    then arbitrarily.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = expr("doc_id <=> first.doc_id AND text_hash = first.text_hash")
    count_col = unique_column_name("copies", docs)
    key_col = unique_column_name("document", docs)
    canonical_keys = (
        members.filter(is_canonical)
        .groupBy(*document_key())
        .agg(F.count("*").alias(count_col))
    )
    canonical_keys = stored(canonical_keys)
    canonical_docs = (
        left_join_results(docs, canonical_keys, **document_key())
        .filter(col(count_col).isNotNull())
        .drop(count_col)
    )
    if canonical_keys.filter(col(count_col) > 1).isEmpty():
        return canonical_docs
    return (
        canonical_docs.withColumn(key_col, struct(*document_key().values()))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Map each distinct ``fingerprint`` with a near duplicate to its component's ``root``.

    Buckets with more than ``bucket_limit`` fingerprints are split repeatedly until all are within
    the limit. The pigeonhole principle guarantees that splitting loses no matches.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    if bucket_limit < 1 << NUM_BLOCKS:
        raise ValueError(f"bucket_limit must be at least {1 << NUM_BLOCKS}")
    distinct_fingerprints, count = materialise_with_count(
        fingerprints.select("fingerprint").distinct()
    )
    keys = map_batches(
        distinct_fingerprints,
        _generate_bucket_keys,
        "bucket long, fingerprint long, rest long",
    )
    key_count = count * NUM_BLOCKS * golay.MAX_CODEWORDS
    free_bits = 64 - BLOCK_BITS
    final_keys = []
    while 1 << free_bits > bucket_limit:
        bucket_sizes = keys.groupBy("bucket").count()
        oversized_buckets, count = materialise_with_count(
            bucket_sizes.filter(col("count") > bucket_limit)
        )
        if not count:
            break
        final_keys.append(lookup_join(keys, oversized_buckets, "bucket", "left_anti"))
        keys, count = materialise_with_count(
            _split_buckets(
                lookup_join(keys, oversized_buckets, "bucket", "left_semi"), free_bits
            )
        )
        key_count = key_count + count
        free_bits = free_bits - free_bits // NUM_BLOCKS

    keys = union_all([*final_keys, keys]).select("bucket", "fingerprint")
    num_partitions = partition_count(keys, key_count, KEYS_PER_PARTITION)
    verify_candidates = partial(_link_near_duplicates, max_distance=max_distance)
    links = map_partitions_by_key(
        keys, xxhash64("bucket"), num_partitions, verify_candidates, LINKS_SCHEMA
    )
    return connected_components(links).toDF("fingerprint", "root")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and its group's canonical document key (``first``)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint = make_arrow_udf(partial(simhash, shingle_words=shingle_words), "long")(
        to_utf8_bytes("text")
    )
    texts = repartition_if_small(docs.select("doc_id", "text"))
    hashed_docs = stored(
        texts.withColumns(document_key() | {"fingerprint": fingerprint}).drop("text")
    )

    join_key = {"fingerprint": col("fingerprint")}
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash")
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    fingerprints = left_join_results(
        fingerprints, link_fingerprints(hashed_docs, max_distance), **join_key
    )
    fingerprints = fingerprints.withColumn("root", coalesce("root", "fingerprint"))
    canonical_keys = fingerprints.groupBy("root").agg(F.min("first").alias("first"))
    return left_join_results(
        hashed_docs,
        left_join_results(fingerprints, canonical_keys, root=col("root")),
        **join_key,
    )


def _generate_bucket_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield bucket keys for a batch, with the 48 bits after each exact-match block as ``rest``."""
    fingerprints = batch["fingerprint"].to_numpy()
    rotated = fingerprints.view(np.uint64)
    for block in range(NUM_BLOCKS):
        block_values = (rotated & (1 << BLOCK_BITS) - 1).astype(np.int64)
        remaining_bits = (rotated >> BLOCK_BITS).astype(np.int64)
        row_idx, codeword_idx = golay.nearby_codewords(
            remaining_bits & (1 << golay.WORD_BITS) - 1
        )
        bucket = (
            block << BLOCK_BITS | block_values[row_idx]
        ) << golay.INDEX_BITS | codeword_idx
        yield pa.record_batch(
            {
                "bucket": bucket,
                "fingerprint": fingerprints[row_idx],
                "rest": remaining_bits[row_idx],
            }
        )
        rotated = rotated >> BLOCK_BITS | rotated << 64 - BLOCK_BITS


def _split_buckets(keys: DataFrame, free_bits: int) -> DataFrame:
    """Emit a sub-bucket key per quarter of ``rest``; near duplicates match in at least one."""
    width = free_bits // NUM_BLOCKS

    def build_subkey(bit_offset: int) -> Column:
        quarter = expr(f"shiftright(rest, {bit_offset}) & {(1 << width) - 1}")
        remaining_bits = expr(
            f"shiftleft(shiftright(rest, {bit_offset + width}), {bit_offset}) | rest % {1 << bit_offset}"
        )
        bucket = xxhash64("bucket", lit(bit_offset), quarter)
        return struct(
            bucket.alias("bucket"), "fingerprint", remaining_bits.alias("rest")
        )

    return keys.select(
        inline(array(*(build_subkey(n * width) for n in range(NUM_BLOCKS))))
    )


def _link_near_duplicates(keys: pa.Table, max_distance: int) -> pa.Table:
    """Compare fingerprints within each bucket and reduce matching pairs to connected components."""
    order = np.argsort(keys["bucket"].to_numpy())
    fingerprints = keys["fingerprint"].to_numpy()[order]
    bucket_starts, bucket_sizes = runs(is_run_start(keys["bucket"].to_numpy()[order]))
    bucket_ends = np.repeat(bucket_starts + bucket_sizes, bucket_sizes)
    row_idx = np.arange(len(fingerprints))
    links = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for offset in range(1, bucket_sizes.max()):
        row_idx = row_idx[row_idx + offset < bucket_ends[row_idx]]
        diff_bits = (fingerprints[row_idx] ^ fingerprints[row_idx + offset]).view(
            np.uint64
        )
        match_idx = row_idx[np.bitwise_count(diff_bits) <= max_distance]
        links.append(
            np.stack([fingerprints[match_idx], fingerprints[match_idx + offset]])
        )
        num_buffered += len(match_idx)
        if num_buffered > LINKS_PER_PARTITION:
            links = [np.stack(find_local_roots(*np.hstack(links)).columns)]
            num_buffered = 0
    return find_local_roots(*np.hstack(links))
