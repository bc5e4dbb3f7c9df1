"""Packing tokenised documents into training sequences, splitting only oversized documents."""

import math
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    isnull,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from viewloom.llm import bin_completion
from viewloom.llm.frames import stored, materialise_with_count, to_utf8_bytes
from viewloom.llm.tasks import (
    chunks,
    map_batches,
    map_partitions_by_key,
    repartition_if_small,
)
from viewloom.llm.tokens import default_tokenizer_path, encoder_for

PIECES_PER_POOL = 40_000
EXTRA_SEARCH_STEPS = 5_000

_ENCODE_BATCH_BYTES = 4 << 20
_PIECE_COLUMNS = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
    "ids": pa.list_(pa.int32()),
}
_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
_PLACEMENTS_SCHEMA = "serial long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to each document's token ids. Documents longer than ``capacity`` are
    split into full-length pieces, except that the first may be shorter. The result has one row per
    piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (checksum of the ids as
    little-endian 32-bit integers), ``ids`` (if ``keep_ids``), ``sequence_id`` and ``offset``.

    Null text is treated as empty, so it yields one token. Invalid UTF-8 is replaced with U+FFFD.
    Each row is a separate document, even if its id is null or duplicated. Other columns are
    ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    tokenizer = docs.sparkSession.sparkContext.broadcast(definition)
    text = make_valid_utf8(to_utf8_bytes("text").cast("string")).cast("binary")
    texts = repartition_if_small(
        docs.select(col("doc_id").cast("long"), text.alias("text"))
    )
    tokenise_fn = partial(
        _tokenise_into_pieces,
        tokenizer=tokenizer,
        capacity=capacity,
        end_id=end_id,
        keep_ids=keep_ids,
    )
    pieces = map_batches(texts, tokenise_fn, _PIECES_SCHEMA)
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_pool: int = PIECES_PER_POOL,
    spare_steps: int = EXTRA_SEARCH_STEPS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into pools of about ``pieces_per_pool``, so each pool reflects the
    corpus's length distribution. Each pool is packed by ``bin_completion.pack_bins``. Only lengths
    and keys are shuffled to the pools, and the plan does not depend on the input partitioning.
    """
    pieces, num_pieces = materialise_with_count(
        pieces.withColumn("serial", monotonically_increasing_id())
    )
    num_pools = max(1, math.ceil(num_pieces / pieces_per_pool))
    items = pieces.select("serial", "length", xxhash64("doc_id", "piece").alias("draw"))
    # Rehash skewed keys: many rows with a null or shared id would all land in the same pool.
    skewed_keys = (
        items.groupBy("draw").count().filter(col("count") > math.isqrt(pieces_per_pool))
    )
    partition_key = when(isnull("count"), col("draw")).otherwise(xxhash64("serial"))
    items = (
        items.join(stored(skewed_keys), "draw", "left")
        .withColumn("draw", partition_key)
        .drop("count")
    )
    pack_fn = partial(
        _pack_pool, capacity=capacity, pools=num_pools, spare_steps=spare_steps
    )
    placements = map_partitions_by_key(
        items, col("draw"), num_pools, pack_fn, _PLACEMENTS_SCHEMA
    )
    return (
        pieces.drop("sequence_id", "offset").join(placements, "serial").drop("serial")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _tokenise_into_pieces(
    batch: pa.RecordBatch,
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    keep_ids: bool,
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(tokenizer.value)
    end_token = np.array([end_id], np.uint32)
    docs = zip(
        batch["doc_id"].to_pylist(),
        (text.as_py() for text in batch["text"]),
        strict=True,
    )
    for chunk in chunks(docs, lambda doc: len(doc[1]), _ENCODE_BATCH_BYTES):
        doc_ids, texts = zip(*chunk, strict=True)
        rows = []
        for doc_id, encoded in zip(doc_ids, encoder.encode(texts), strict=True):
            token_ids = np.concatenate(
                [encoded, end_token], dtype="<i4", casting="unsafe"
            )
            for piece_idx, stop in enumerate(
                reversed(range(len(token_ids), 0, -capacity))
            ):
                start = max(stop - capacity, 0)
                piece_tokens = token_ids[start:stop]
                output_ids = piece_tokens if keep_ids else None
                rows.append(
                    (
                        doc_id,
                        piece_idx,
                        start,
                        len(piece_tokens),
                        zlib.crc32(piece_tokens),
                        output_ids,
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PIECE_COLUMNS))
        )


def _pack_pool(pool: pa.Table, capacity: int, pools: int, spare_steps: int) -> pa.Table:
    """Bin-pack a pool's piece lengths, then assign each slot to a piece of matching length."""
    pool = pool.sort_by(
        [("length", "ascending"), ("draw", "ascending"), ("serial", "ascending")]
    )
    lengths = pool["length"].to_numpy()
    if not 1 <= lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"pieces must be 1 to {capacity} long")
    bins = bin_completion.pack_bins(
        np.bincount(lengths, minlength=capacity + 1), spare_steps
    )
    sizes = np.array([size for items in bins for size in items])
    counts = np.array([len(items) for items in bins])
    pool_offsets = np.cumsum(sizes) - sizes
    offsets = pool_offsets - np.repeat(pool_offsets[np.cumsum(counts) - counts], counts)
    sequence_ids = (
        np.repeat(np.arange(len(bins)), counts) * pools + pool["part"][0].as_py()
    )
    order = np.argsort(sizes, kind="stable")
    return pa.table(
        {
            "serial": pool["serial"],
            "sequence_id": sequence_ids[order],
            "offset": offsets[order],
        }
    )
