"""Partition a corpus into small groups of segments so that identical windows share a group.

A window is any substring of ``width`` bytes. Its anchor (minimiser) is the minimum hash of its
substrings of half that width. Identical windows have the same anchor, as do most adjacent windows,
so only anchors are shuffled at first. Text is shuffled only where an anchor occurs more than once.

Windows are grouped by a routing key, ``route``, derived from their anchor's first occurrence. This
keeps a duplicated passage contiguous and co-located with its original. Frequent anchors use their
own hash as the routing key.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    sha2,
    struct,
    substring,
    unhex,
)

from viewloom.llm.arrays import ragged_range, runs, mix64, is_run_start
from viewloom.llm.frames import partition_count, stored, materialise_with_count
from viewloom.llm.tasks import chunks, map_batches, map_partitions_by_key
from viewloom.operators.joins import lookup_join, union_all

FREQUENT_ANCHOR_THRESHOLD = 64
MAX_RUN_LENGTH = 255
BYTES_PER_ORIGIN = 1 << 14
TEXT_BYTES_PER_PARTITION = 16 << 20

_HASH_BATCH_BYTES = 1 << 15
_ANCHOR_BATCH_SIZE = 300_000
_SEGMENTS_SCHEMA = "doc long, twin long, start long, route long, content binary"
_ROUTED_RUNS_SCHEMA = (
    "doc long, twin long, start int, windows short, route long, is_frequent boolean"
)
# ``seen`` is the anchor's occurrence count as known on the map side, before the shuffle.
_ANCHOR_DTYPE = np.dtype(
    {
        "names": ["hash", "doc", "twin", "start", "windows", "seen"],
        "formats": ["<u8", "<i8", "<i8", "<i4", "u1", "u1"],
    }
)


class AnchorRuns(NamedTuple):
    """Runs of consecutive ``windows`` sharing an anchor; ``recurs`` flags a repeat within a run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    texts: Sequence[bytes], width: int, anchor_width: int
) -> AnchorRuns:
    """Group all windows into runs by anchor. Each text must be at least ``width`` bytes long."""
    hashes = min_hashes = _substring_hashes(b"".join(texts), anchor_width)
    for step in _doubling_steps(1, width - anchor_width + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

    text_offsets = np.cumsum([0, *map(len, texts)])
    window_stops = text_offsets[1:] - width + 1
    is_start = is_run_start(min_hashes)
    is_start[text_offsets[:-1]] = is_start[window_stops[:-1]] = True
    anchor_repeats = (
        np.append(False, hashes[: len(min_hashes) - 1] == min_hashes[1:]) & ~is_start
    )
    run_starts, run_lengths = runs(is_start)
    has_repeat = np.logical_or.reduceat(anchor_repeats, run_starts)
    text_idx = np.searchsorted(text_offsets, run_starts, side="right") - 1

    num_splits = -(-run_lengths // MAX_RUN_LENGTH) * (
        run_starts < window_stops[text_idx]
    )
    run_idx = np.repeat(np.arange(len(run_starts)), num_splits)
    split_offsets = ragged_range(num_splits) * MAX_RUN_LENGTH
    return AnchorRuns(
        text_idx[run_idx],
        run_starts[run_idx] - text_offsets[text_idx[run_idx]] + split_offsets,
        np.minimum(run_lengths[run_idx] - split_offsets, MAX_RUN_LENGTH),
        min_hashes[run_starts[run_idx]],
        has_repeat[run_idx],
    )


def find_candidate_segments(
    texts: DataFrame, total_bytes: int, width: int, group_bytes: int
) -> DataFrame:
    """Return the segments of ``texts`` that may contain a duplicate window, with their ``route``.

    ``texts`` has one row of ``content`` per (``doc``, ``twin``) key. The result has the same
    columns plus each segment's ``start``, ``length`` and ``digest``. Each route holds at most
    ``group_bytes`` of distinct segments: oversized routes are split again using longer anchors,
    and finally whole windows.
    """
    parts = partition_count(texts, total_bytes, TEXT_BYTES_PER_PARTITION)
    # Sort so that a retried task produces the same batches, and therefore the same payloads.
    sorted_texts = texts.sortWithinPartitions("doc", "twin")
    partition_fn = partial(_partition_anchors, width=width, parts=parts)
    payloads = map_batches(sorted_texts, partition_fn, "target long, anchors binary")
    routed_runs = map_partitions_by_key(
        payloads, col("target"), parts, _route_anchors, _ROUTED_RUNS_SCHEMA
    )
    run_struct = struct("start", "windows", "route", "is_frequent")
    runs_by_text = routed_runs.repartition("doc", "twin").groupBy("doc", "twin")
    candidates = texts.join(
        runs_by_text.agg(collect_list(run_struct).alias("runs")), ["doc", "twin"]
    )
    segments = _materialise_with_digest(
        map_batches(
            candidates, partial(_extract_segments, width=width), _SEGMENTS_SCHEMA
        )
    )

    final_segments = []
    for anchor_width in sorted({width - width // 12, width}):
        distinct_segments = segments.select("route", "digest", "length").distinct()
        route_sizes = distinct_segments.groupBy("route").agg(
            F.sum("length").alias("bytes")
        )
        oversized_routes, count = materialise_with_count(
            route_sizes.filter(col("bytes") > group_bytes)
        )
        if not count:
            break
        final_segments.append(
            lookup_join(segments, oversized_routes, "route", "left_anti")
        )
        resplit_fn = partial(_resplit_segments, width=width, anchor_width=anchor_width)
        segments = _materialise_with_digest(
            map_batches(
                lookup_join(segments, oversized_routes, "route", "left_semi"),
                resplit_fn,
                _SEGMENTS_SCHEMA,
            )
        )
    return union_all([*final_segments, segments])


def _materialise_with_digest(segments: DataFrame) -> DataFrame:
    digest = substring(unhex(sha2("content", 256)), 1, 16)
    return stored(segments.withColumns({"length": length("content"), "digest": digest}))


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _substring_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes by combining the hashes of its two halves."""
    base_width = 8 if width >= 8 else 1
    hashes = np.ndarray(
        len(data) - base_width + 1, f"<u{base_width}", data, strides=1
    ).astype(np.uint64)
    for step in _doubling_steps(base_width, width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return mix64(hashes)


def _extract_anchors(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """Yield a batch's anchor records, hashing texts in overlapping blocks that fit in CPU cache."""
    doc_ids = batch["doc"].to_numpy()
    twin_ids = batch["twin"].to_numpy()
    blocks = (
        (row_idx, start, text[start : start + _HASH_BATCH_BYTES + width - 1])
        for row_idx, text in enumerate(value.as_py() for value in batch["content"])
        for start in range(0, len(text) - width + 1, _HASH_BATCH_BYTES)
    )
    for chunk in chunks(blocks, lambda block: len(block[2]), _HASH_BATCH_BYTES):
        block_rows, block_starts, texts = zip(*chunk, strict=True)
        anchor_runs = find_anchor_runs(texts, width, (width + 1) // 2)
        row_idx, start = (
            np.array(block_rows)[anchor_runs.text],
            np.array(block_starts)[anchor_runs.text] + anchor_runs.start,
        )
        columns = [
            anchor_runs.anchor,
            doc_ids[row_idx],
            twin_ids[row_idx],
            start,
            anchor_runs.windows,
            1 + anchor_runs.recurs,
        ]
        yield np.asarray(np.rec.fromarrays(columns, dtype=_ANCHOR_DTYPE)).view(np.uint8)


def _partition_anchors(
    batch: pa.RecordBatch, width: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """Serialise anchors into one payload per target partition, byte-transposed for compression.

    The route of a locally frequent anchor is already known. One occurrence goes to its hash
    partition to mark it as frequent there, and the rest are distributed round-robin to avoid skew.
    """
    for chunk in chunks(
        _extract_anchors(batch, width), len, _ANCHOR_BATCH_SIZE * _ANCHOR_DTYPE.itemsize
    ):
        records = np.concatenate(chunk).reshape(-1, _ANCHOR_DTYPE.itemsize)
        anchors = records.view(_ANCHOR_DTYPE).ravel()
        order = np.argsort(anchors["hash"], kind="stable")
        _, counts = runs(is_run_start(anchors["hash"][order]))
        is_frequent = np.repeat(counts >= FREQUENT_ANCHOR_THRESHOLD, counts)
        anchors["seen"][order[is_frequent]] = FREQUENT_ANCHOR_THRESHOLD
        partition_ids = (anchors["hash"] % parts).astype(np.int64)
        partition_ids[order] = (
            partition_ids[order] + ragged_range(counts) * is_frequent
        ) % parts
        order = np.argsort(partition_ids)
        group_starts, _ = runs(is_run_start(partition_ids[order]))
        payloads = [
            group.T.tobytes()
            for group in np.split(records.take(order, axis=0), group_starts[1:])
        ]
        yield pa.record_batch(
            {"target": partition_ids[order[group_starts]], "anchors": payloads}
        )


def _route_anchors(payloads: pa.Table) -> pa.Table:
    """Filter to runs whose anchor occurs more than once and assign each a routing key."""
    byte_planes = [
        np.frombuffer(payload, np.uint8) for payload in payloads["anchors"].to_pylist()
    ]
    records = np.hstack(
        [plane.reshape(_ANCHOR_DTYPE.itemsize, -1) for plane in byte_planes]
    ).T
    anchors = np.ascontiguousarray(records).view(_ANCHOR_DTYPE).ravel()
    _, group_ids = np.unique(anchors["hash"], return_inverse=True)
    occurrences = np.bincount(group_ids, anchors["seen"])[group_ids]
    anchors, occurrences = anchors[occurrences > 1], occurrences[occurrences > 1]
    order = np.lexsort([anchors[name] for name in ("start", "twin", "doc", "hash")])
    anchors, is_frequent = (
        anchors[order],
        occurrences[order] >= FREQUENT_ANCHOR_THRESHOLD,
    )

    group_starts, counts = runs(is_run_start(anchors["hash"]))
    origin_hashes = np.zeros(len(group_starts), np.uint64)
    for field in anchors["doc"], anchors["twin"], anchors["start"] // BYTES_PER_ORIGIN:
        origin_hashes = mix64(origin_hashes + field[group_starts].astype(np.uint64))
    route = np.where(is_frequent, anchors["hash"], np.repeat(origin_hashes, counts))
    location_cols = {name: anchors[name].copy() for name in ("doc", "twin", "start")}
    routing_cols = {"route": route.view(np.int64), "is_frequent": is_frequent}
    return pa.table(
        location_cols | {"windows": anchors["windows"].astype(np.int16)} | routing_cols
    )


def _extract_segments(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Extract the text of routed runs, merging adjacent runs that share a route into a segment."""
    row_idx = batch["runs"].value_parent_indices().to_numpy()
    routed_runs = batch["runs"].flatten()
    order = np.lexsort([routed_runs.field("start").to_numpy(), row_idx])
    start, run_lengths, route, is_frequent = (
        np.asarray(field)[order] for field in routed_runs.flatten()
    )
    # Keep periodic text in short runs: they are identical, so they only need to be sorted once.
    is_periodic = is_frequent & (np.roll(run_lengths, 1) == MAX_RUN_LENGTH)
    is_start = (
        is_run_start(row_idx, route)
        | is_periodic
        | (start != np.roll(start + run_lengths, 1))
    )
    end = (start + run_lengths)[np.roll(is_start, -1)] + width - 1
    yield _build_segment_batch(
        batch, row_idx[is_start], start[is_start], end, route[is_start]
    )


def _resplit_segments(
    batch: pa.RecordBatch, width: int, anchor_width: int
) -> Iterator[pa.RecordBatch]:
    """Split segments into runs using a longer anchor, which becomes each run's routing key."""
    row_offset = 0
    for texts in chunks(batch["content"].to_pylist(), len, _HASH_BATCH_BYTES):
        rows = batch.slice(row_offset, len(texts))
        anchor_runs = find_anchor_runs(texts, width, anchor_width)
        end = anchor_runs.start + anchor_runs.windows + width - 1
        offset = rows["start"].to_numpy()[anchor_runs.text]
        yield _build_segment_batch(
            rows,
            anchor_runs.text,
            anchor_runs.start,
            end,
            anchor_runs.anchor.view(np.int64),
            offset,
        )
        row_offset += len(texts)


def _build_segment_batch(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    route: np.ndarray,
    offset: np.ndarray | int = 0,
) -> pa.RecordBatch:
    texts = [memoryview(value.as_buffer()) for value in batch["content"]]
    spans = zip(row_idx.tolist(), start.tolist(), end.tolist(), strict=True)
    return pa.record_batch(
        {
            "doc": batch["doc"].take(row_idx),
            "twin": batch["twin"].take(row_idx),
            "start": start.astype(np.int64) + offset,
            "route": route,
            "content": pa.array(
                (texts[i][lo:hi].tobytes() for i, lo, hi in spans), pa.binary()
            ),
        }
    )
