"""Exact substring deduplication using the LCP interval trees of enhanced suffix arrays.

``anchors`` routes all occurrences of a window to one small group of segments. Identical segments
are aggregated before the shuffle, so a substring found in a billion documents is sorted once.
Each group is indexed by an enhanced suffix array, and a stack scan yields its maximal repeats.

A repeat that spans several groups is found as a chain of overlapping fragments covering the same
bytes. ``maximal_repeats`` extends the fragments back into complete repeats.

Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text. Rows with
the same id and text count as one document. Null text is treated as empty.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    first,
    isnull,
    length,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from viewloom.llm.anchors import find_candidate_segments
from viewloom.llm.arrays import merge_spans
from viewloom.llm.frames import (
    left_join_results,
    unique_column_name,
    partition_count,
    stored,
    task_count,
    to_utf8_bytes,
)
from viewloom.llm.repeat_groups import extend_to_maximal_repeats
from viewloom.llm.suffix_array import EnhancedSuffixArray
from viewloom.llm.tasks import (
    chunks,
    make_arrow_udf,
    ship_library,
    repartition_if_small,
)
from viewloom.operators.joins import lookup_join

MIN_LENGTH = 100
GROUP_BYTES = 1 << 20
SEGMENT_BYTES_PER_PARTITION = 16 << 20

_SORT_BATCH_BYTES = 1 << 16
_OCCURRENCE_BATCH_SIZE = 1 << 16
_MAX_ID = 2**63 - 1
# A match is at byte offset ``shift`` in the segment at ``start``, or in each of its duplicates.
_MATCHES_SCHEMA = "doc long, twin long, start long, shift long, length long, repeat_id long, copies_of binary"
_REMOVAL_RESULT_SCHEMA = (
    "struct<kept: binary, spans: array<struct<start: long, length: long>>>"
)

# Maps a suffix array and its segments to arrays of positions, lengths and repeat ids.
OccurrenceFinder = Callable[
    [EnhancedSuffixArray, list[bytes], int], Iterator[np.ndarray]
]


def maximal_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Find maximal repeats of at least ``min_length`` bytes, with one row per occurrence.

    The columns are ``repeat_id``, ``length``, ``doc_id`` and ``start``; lengths and offsets are in
    bytes. The repeats cover every repeated substring of ``min_length`` bytes. A repeat may be
    omitted if all such substrings in it also occur elsewhere, since other repeats cover it. For
    short-period text spanning hundreds of bytes, only some overlapping occurrences are listed.
    """
    matches, doc_key = _search_repeats(docs, min_length, group_bytes, _all_occurrences)
    repeats = extend_to_maximal_repeats(
        stored(matches), _select_contents(docs, doc_key).distinct()
    )
    doc_id = when(col("twin") >= 0, col("doc")).alias("doc_id")
    return repeats.select("repeat_id", "length", doc_id, "start")


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also starts earlier.

    The earlier occurrence may be in a previous document or the same one, and may overlap. Matches
    are evaluated against the original input. Returns every row of ``docs`` with two added columns,
    which overwrite any of the same name: ``removed_spans`` (merged spans as ``start`` and
    ``length``) and ``kept_bytes``. A span boundary may split a multi-byte character.
    """
    df, result_col = _with_spans(docs, min_length, group_bytes)
    df = df.withColumn(
        result_col,
        make_arrow_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA)(
            _text_if_has_spans(result_col), result_col
        ),
    )
    kept_bytes = coalesce(col(result_col)["kept"], to_utf8_bytes("text"))
    return df.withColumns(
        {"removed_spans": col(result_col)["spans"], "kept_bytes": kept_bytes}
    ).drop(result_col)


def deduplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as in ``remove_repeats``.

    Partial UTF-8 characters left at span boundaries are dropped. Null text stays null.
    """
    df, spans_col = _with_spans(docs, min_length, group_bytes)
    text = make_arrow_udf(_remaining_text, "string")(
        _text_if_has_spans(spans_col), spans_col
    )
    return df.withColumn("text", coalesce(text, col("text"))).drop(spans_col)


def _with_spans(
    docs: DataFrame, min_length: int, group_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of spans to remove (null if none); return the DataFrame and the column name."""
    matches, doc_key = _search_repeats(
        docs, min_length, group_bytes, _later_occurrences
    )
    spans_col = unique_column_name("spans", docs)
    spans = matches.groupBy(*doc_key).agg(
        collect_list(array("start", "length")).alias(spans_col)
    )
    return left_join_results(docs, spans, **doc_key), spans_col


def _select_contents(docs: DataFrame, doc_key: dict[str, Column]) -> DataFrame:
    return docs.select(*doc_key.values(), to_utf8_bytes("text")).toDF(
        *doc_key, "content"
    )


def _text_if_has_spans(spans: str) -> Column:
    """Return the text bytes, or null if there are no spans, to avoid serialising them to Python."""
    return when(col(spans).isNotNull(), to_utf8_bytes("text"))


def _search_repeats(
    docs: DataFrame, min_length: int, group_bytes: int, report: OccurrenceFinder
) -> tuple[DataFrame, dict[str, Column]]:
    """Return matches from ``report`` with document offsets, and the document key expressions."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    row_count, id_count, total_bytes = docs.agg(
        count("*"), count_distinct("doc_id"), F.sum(length(to_utf8_bytes("text")))
    ).first()
    # Every anchor carries its document key, so only pay for a tie-breaker on null or duplicate ids.
    tie_breaker = lit(0).cast("long")
    if id_count < row_count:
        text_hash = shiftrightunsigned(xxhash64(to_utf8_bytes("text")), 1)
        tie_breaker = when(isnull("doc_id"), bitwise_not(text_hash)).otherwise(
            text_hash
        )
    doc_key = {
        "doc": coalesce(col("doc_id").cast("long"), lit(_MAX_ID)),
        "twin": tie_breaker,
    }
    texts = _select_contents(docs, doc_key)
    texts = texts.distinct() if id_count < row_count else repartition_if_small(texts)

    segments = find_candidate_segments(texts, total_bytes or 0, min_length, group_bytes)
    distinct_segments = segments.groupBy("route", "digest").agg(
        F.min(struct("doc", "twin", "start")).alias("first"),
        (count("*") > 1).alias("is_copied"),
        first("content").alias("content"),
    )
    (segment_bytes,) = segments.agg(F.sum("length")).first()
    num_partitions = task_count(
        docs, partition_count(docs, segment_bytes or 0, SEGMENT_BYTES_PER_PARTITION)
    )
    groups = (
        distinct_segments.select("first.*", "route", "digest", "is_copied", "content")
        .repartition(num_partitions, "route")
        .sortWithinPartitions("route")
    )
    ship_library(docs.sparkSession)
    scan = partial(_scan_groups, min_length=min_length, report=report)
    matches = stored(groups.mapInArrow(scan, _MATCHES_SCHEMA))

    matches_to_expand = matches.filter("copies_of IS NOT NULL").selectExpr(
        "copies_of AS digest",
        "struct(doc, twin, start) AS first",
        "shift",
        "length",
        "repeat_id",
    )
    expanded = lookup_join(
        segments.select(*doc_key, "start", "digest"),
        matches_to_expand,
        "digest",
        "inner",
    )
    expanded = expanded.filter("struct(doc, twin, start) != first").drop(
        "digest", "first"
    )
    matches = (
        matches.filter("copies_of IS NULL").drop("copies_of").unionByName(expanded)
    )
    return matches.withColumn("start", expr("start + shift")).drop("shift"), doc_key


def _scan_groups(
    batches: Iterator[pa.RecordBatch], min_length: int, report: OccurrenceFinder
) -> Iterator[pa.RecordBatch]:
    """Scan segments sorted by route. Routes have disjoint windows, so small ones share an index."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    groups = (list(group) for _, group in groupby(rows, itemgetter(3)))
    for chunk in chunks(groups, _content_bytes, _SORT_BATCH_BYTES):
        in_corpus_order = sorted(row for group in chunk for row in group)
        *locations, _, digests, has_duplicates, texts = zip(
            *in_corpus_order, strict=True
        )
        (doc_ids, tie_breakers, starts), digests = np.array(locations), pa.array(
            digests, pa.binary()
        )
        index = EnhancedSuffixArray(texts, has_duplicates)
        for positions, lengths, repeat_ids in report(index, texts, min_length):
            segment_idx, offsets, in_duplicate = index.locate(positions)
            yield pa.record_batch(
                {
                    "doc": doc_ids[segment_idx],
                    "twin": tie_breakers[segment_idx],
                    "start": starts[segment_idx],
                    "shift": offsets,
                    "length": lengths,
                    "repeat_id": repeat_ids,
                    "copies_of": digests.take(
                        pa.array(segment_idx, mask=~in_duplicate)
                    ),
                }
            )


def _content_bytes(group: list[tuple]) -> int:
    return sum(len(row[-1]) for row in group)


def _all_occurrences(
    index: EnhancedSuffixArray, texts: list[bytes], min_length: int
) -> Iterator[np.ndarray]:
    concatenated = b"\0".join(texts)
    repeats = index.maximal_repeats(min_length)
    for batch in chunks(
        repeats, lambda repeat: repeat.high - repeat.low, _OCCURRENCE_BATCH_SIZE
    ):
        positions = [index.suffixes[repeat.low : repeat.high] for repeat in batch]
        substrings = (
            concatenated[repeat.first : repeat.first + repeat.length]
            for repeat in batch
        )
        repeat_ids = np.fromiter(
            map(xxhash.xxh64_intdigest, substrings), np.uint64
        ).view(np.int64)
        lengths_and_ids = [[repeat.length for repeat in batch], repeat_ids]
        matches = np.vstack(
            [
                np.hstack(positions),
                np.repeat(lengths_and_ids, [*map(len, positions)], 1),
            ]
        )
        # Duplicate segments are only indexed at offset 0, but also contain all later matches.
        segment_idx, offsets, _ = index.locate(matches[0])
        duplicate_matches = matches[:, index.copied[segment_idx] & (offsets > 0)]
        duplicate_matches[0] += index.size
        yield np.hstack([matches, duplicate_matches])


def _later_occurrences(
    index: EnhancedSuffixArray, _: list[bytes], min_length: int
) -> Iterator[np.ndarray]:
    """Yield the merged spans of all but the first occurrence of each repeat.

    An occurrence inside a non-first occurrence of a longer repeat is already covered, so the
    ``later`` positions are sufficient and the runtime stays linear even on periodic text.
    """
    lengths = np.zeros(2 * index.size, np.int64)
    for repeat in index.maximal_repeats(min_length):
        lengths[repeat.later] = repeat.length
    starts = np.flatnonzero(lengths)
    starts, ends = merge_spans(starts, starts + lengths[starts])
    yield np.stack([starts, ends - starts, np.zeros_like(starts)])


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[bytes | None, list[tuple]]:
    """Return the text with ``spans`` removed (None if there are no spans) and the merged spans."""
    if not spans:
        return None, []
    starts, lengths = np.array(spans).T
    starts, ends = (bounds.tolist() for bounds in merge_spans(starts, starts + lengths))
    kept_bytes = b"".join(
        text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)
    )
    return kept_bytes, [
        (start, end - start) for start, end in zip(starts, ends, strict=True)
    ]


def _remaining_text(text: bytes | None, spans: list[list[int]] | None) -> str | None:
    return _remove_spans(text, spans)[0].decode(errors="ignore") if spans else None
