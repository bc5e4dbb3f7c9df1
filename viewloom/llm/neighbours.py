"""Maximum inner product search (MIPS) using multi-probe p-stable LSH with exact reranking.

An extra coordinate maps all vectors onto a sphere, where maximising the inner product minimises
the distance (Neyshabur and Srebro, 2015). Each vector is hashed to one bucket per table. Buckets
are grouped into cells of bounded size, and a query is shuffled once to each cell it probes. Skewed
cells with too many vectors or queries are split into tiles rather than truncated.

Each table shuffles a copy of the vectors, so the tables are searched a few at a time. Each pass
frees its disk space on completion and gives the next pass a score threshold for each query.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from viewloom.llm.arrays import ragged_range, runs, is_run_start
from viewloom.llm.frames import stored
from viewloom.llm.stable_hashing import HashTables
from viewloom.llm.tasks import map_batches, repartition_if_small
from viewloom.operators.joins import lookup_join
from viewloom.session import temporary_files

TABLES = 12
TABLES_PER_PASS = 2
TARGET_RECALL = 0.96
TUNING_QUERIES = 200
VECTORS_PER_TILE = 100_000
QUERIES_PER_TILE = 20_000
VECTORS_PER_BUCKET = 64
# If this many probes per table miss the target recall, tuning enlarges the buckets instead.
MOST_PROBES = 4096

_SCORE_BATCH_SIZE = 1 << 19
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LshIndex:
    """Hash tables and probe settings for vectors with a norm of at most ``radius``.

    ``cosine`` is the cosine similarity of a typical neighbour, and ``recall`` is the recall
    measured against brute-force search during tuning.
    """

    tables: HashTables
    radius: float
    cells_per_table: int
    cosine: float = 0.0
    probes: int = 1
    recall: float = 1.0

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to the rows of a float64 matrix, zero-padding shorter ones."""
        vectors = pa.chunked_array(
            getattr(vectors, "chunks", [vectors])
        ).combine_chunks()
        dim = self.tables.directions.shape[1] - 1
        matrix = np.zeros((len(vectors), dim))
        matrix[np.arange(dim) < np.asarray(vectors.value_lengths())[:, None]] = (
            vectors.flatten()
        )
        return matrix

    def buckets(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each vector in the given table."""
        scaled = vectors / self.radius
        extra_coord = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        return self.tables.buckets(table, np.column_stack([scaled, extra_coord]))

    def probed(self, table: int, queries: np.ndarray) -> np.ndarray:
        """Return the buckets each query probes in the given table, most likely first."""
        points = np.pad(
            queries / np.abs(queries).max(axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        return self.tables.probes(table, points, self.probes, self.cosine)

    def cells(self, table: int, buckets: np.ndarray) -> np.ndarray:
        """Map buckets of the given table to cell ids."""
        return table * self.cells_per_table + buckets % self.cells_per_table


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    target_recall: float = TARGET_RECALL,
    tables: int = TABLES,
    tables_per_pass: int = TABLES_PER_PASS,
    tuning_queries: int = TUNING_QUERIES,
    vectors_per_tile: int = VECTORS_PER_TILE,
    queries_per_tile: int = QUERIES_PER_TILE,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``count`` vectors by inner product for each query.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank`` (from 1),
    ``vec_id`` and the exact ``score``. Ties go to the smaller id, and self-matches are excluded.
    The number of probes is the smallest that reaches ``target_recall`` against brute force on up
    to ``tuning_queries`` queries. A query whose buckets hold too few vectors falls back to
    exhaustive search, so it has fewer than ``count`` results only if no more vectors exist.
    ``tables_per_pass`` trades disk usage against the number of jobs; neither it nor the tile sizes
    affect the result.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a
    null or non-finite value. Duplicate ids resolve to the maximum embedding, shorter vectors are
    zero-padded, and other columns are ignored.
    """
    if (
        min(count, tables, tables_per_pass, tuning_queries) < 1
        or not 0 < target_recall <= 1
    ):
        raise ValueError(
            "counts must be positive, and target_recall above 0 and at most 1"
        )
    # Among duplicate embeddings, only the smallest ids can appear in any query's results.
    duplicate_window = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = _clean_vectors(vectors).withColumn(
        "copy", row_number().over(duplicate_window)
    )
    vectors = stored(vectors.filter(col("copy") <= count + 1).drop("copy"))
    queries = stored(_clean_vectors(queries))
    norm = aggregate("embedding", lit(0.0), hypot)
    num_vectors, radius, dim = vectors.agg(
        F.count("*"), F.max(norm), F.max(size("embedding"))
    ).first()
    (query_dim,) = queries.agg(F.max(size("embedding"))).first()
    if not (num_vectors and query_dim):
        return _rank_top_k(
            vectors.sparkSession.createDataFrame([], _PAIRS_SCHEMA), count
        )

    num_hashes = max(2, round(math.log2(num_vectors / VECTORS_PER_BUCKET)))
    hash_tables = HashTables.draw(max(dim, query_dim) + 1, tables, num_hashes, seed)
    index = LshIndex(hash_tables, radius, math.ceil(2 * num_vectors / vectors_per_tile))
    sample = queries.orderBy(xxhash64("vec_id")).limit(tuning_queries).toArrow()
    index = _tune_index(index, vectors, sample, count, target_recall)
    _log.info(
        "%d probes in each of %d tables: recall %.3f",
        index.probes,
        tables,
        index.recall,
    )

    search = _TiledSearch(index, count, vectors_per_tile, queries_per_tile)
    top_k = search.in_tables(vectors, queries, tables_per_pass)
    fallback_queries = stored(
        _with_score_thresholds(queries, top_k, count).filter(col("floor") == -math.inf)
    )
    if fallback_queries.isEmpty():
        return top_k
    top_k = top_k.join(
        fallback_queries.selectExpr("vec_id AS query_id"), "query_id", "left_anti"
    )
    return top_k.union(search.exhaustively(vectors, fallback_queries))


@dataclass(frozen=True)
class _TiledSearch:
    """Top-k search that scores query-vector pairs in tiles of bounded size."""

    index: LshIndex
    count: int
    vectors_per_tile: int
    queries_per_tile: int

    def in_tables(
        self, vectors: DataFrame, queries: DataFrame, tables_per_pass: int
    ) -> DataFrame:
        """Return each query's top-k vectors from the probed buckets of all tables."""
        cell_sizes = map_batches(
            vectors, partial(_cell_sizes, index=self.index), "cell long, size long"
        )
        cell_sizes = stored(cell_sizes.groupBy("cell").agg(F.sum("size").alias("size")))
        table_ids = range(len(self.index.tables))
        top_k = None
        for start in table_ids[::tables_per_pass]:
            pass_kwargs = {
                "index": self.index,
                "tables": table_ids[start : start + tables_per_pass],
            }
            entries = _assign_cells(
                vectors, partial(_build_index_entries, **pass_kwargs), "bucket long"
            )
            pass_queries = repartition_if_small(
                _with_score_thresholds(queries, top_k, self.count)
            )
            query_probes = _assign_cells(
                pass_queries,
                partial(_build_query_probes, **pass_kwargs),
                "probes array<long>",
            )
            with temporary_files(query_probes) as query_probes:
                pairs = self._compare(entries, cell_sizes, query_probes)
                pairs = pairs if top_k is None else pairs.union(top_k.drop("rank"))
                top_k = stored(_rank_top_k(pairs, self.count))
        return top_k

    def exhaustively(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Run a brute-force top-k search by assigning all vectors to a single bucket."""
        entries = vectors.selectExpr("*", "0L AS cell", "0L AS bucket")
        cell_sizes = entries.groupBy("cell").agg(F.count("*").alias("size"))
        query_probes = queries.selectExpr("*", "0L AS cell", "array(0L) AS probes")
        return _rank_top_k(self._compare(entries, cell_sizes, query_probes), self.count)

    def _compare(
        self, entries: DataFrame, cell_sizes: DataFrame, query_probes: DataFrame
    ) -> DataFrame:
        """Cogroup vectors and queries by cell and tile, and score each tile's candidates."""
        query_counts = query_probes.groupBy("cell").count()
        tile_rows = ceil(col("size") / self.vectors_per_tile).alias("rows")
        tile_columns = ceil(col("count") / self.queries_per_tile).alias("columns")
        grid = stored(
            cell_sizes.join(query_counts, "cell").select(
                "cell", tile_rows, tile_columns
            )
        )

        def group_by_tile(df: DataFrame, salted_axis: str, replicated_axis: str):
            salt: dict[str, Column] = {
                salted_axis: pmod(xxhash64("vec_id"), col(salted_axis))
            }
            df = lookup_join(df, grid, "cell", "inner").withColumns(salt)
            df = df.withColumn(
                replicated_axis, explode(sequence(lit(0), col(replicated_axis) - 1))
            )
            return df.toDF(*df.columns).groupBy("cell", "rows", "columns")

        tiles = group_by_tile(entries, "rows", "columns").cogroup(
            group_by_tile(query_probes, "columns", "rows")
        )
        return tiles.applyInArrow(
            lambda left, right: _rerank(left, right, self.index, self.count),
            _PAIRS_SCHEMA,
        )


def _with_score_thresholds(
    queries: DataFrame, top_k: DataFrame | None, count: int
) -> DataFrame:
    """Add ``floor``: each query's score at rank ``count``, or -inf if it has fewer results."""
    if top_k is None:
        return queries.withColumn("floor", lit(-math.inf))
    thresholds = top_k.filter(col("rank") == count).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    return queries.join(thresholds, "vec_id", "left").fillna(-math.inf, "floor")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.filter(
        is_finite & exists("embedding", lambda x: x != 0)
    ).dropna(subset="vec_id")
    grouped = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return grouped.agg(F.max("embedding").alias("embedding"))


def _assign_cells(
    vectors: DataFrame, assign_fn: Callable, extra_schema: str
) -> DataFrame:
    return map_batches(
        vectors, assign_fn, f"{vectors.schema.toDDL()}, cell long, {extra_schema}"
    )


def _rank_top_k(pairs: DataFrame, count: int) -> DataFrame:
    """Rank and deduplicate candidates across tables and tiles, keeping ``count`` per query."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", dense_rank().over(rank_window)).filter(
        col("rank") <= count
    )
    return ranked.select("query_id", "rank", *pairs.columns[1:]).distinct()


def _tune_index(
    index: LshIndex, vectors: DataFrame, sample: pa.Table, count: int, target: float
) -> LshIndex:
    """Tune the probe count to reach ``target`` recall on the sample's exact neighbours."""
    sample = sample.sort_by("vec_id")
    compare = partial(_compare_with_sample, sample=sample, index=index, count=count)
    schema = f"{_PAIRS_SCHEMA}, embedding {dict(vectors.dtypes)['embedding']}"
    ground_truth = _rank_top_k(map_batches(vectors, compare, schema), count).toArrow()
    if not ground_truth.num_rows:
        return index
    queries = index.matrix(sample["embedding"])
    neighbours = index.matrix(ground_truth["embedding"])
    query_indices = np.searchsorted(sample["vec_id"], ground_truth["query_id"])
    cosines = (
        np.asarray(ground_truth["score"])
        / np.linalg.norm(queries, axis=1)[query_indices]
        / index.radius
    )
    lower_quartile = np.quantile(np.nan_to_num(cosines), 0.25)
    index = replace(index, cosine=float(np.clip(lower_quartile, 0, 0.99)))

    while True:
        if index.probes < MOST_PROBES:
            index = replace(index, probes=index.probes * 4)
        else:
            index = replace(index, tables=index.tables.coarser())
        probes_needed = np.full(len(neighbours), np.inf)
        for table in range(len(index.tables)):
            buckets = index.buckets(table, neighbours)
            for query_idx, probed in enumerate(index.probed(table, queries)):
                rows = np.flatnonzero(query_indices == query_idx)
                match_idx, probe_idx = np.nonzero(buckets[rows, None] == probed)
                np.minimum.at(probes_needed, rows[match_idx], probe_idx + 1)
        min_probes = np.quantile(probes_needed, target, method="higher")
        if min_probes <= index.probes:
            return replace(
                index,
                probes=int(min_probes),
                recall=float(np.mean(probes_needed <= min_probes)),
            )


def _compare_with_sample(
    batch: pa.RecordBatch, sample: pa.Table, index: LshIndex, count: int
) -> Iterator[pa.RecordBatch]:
    entries = pa.table(batch).sort_by("vec_id")
    query_probes = sample.append_column("probes", pa.array([[0]] * len(sample)))
    query_probes = query_probes.append_column(
        "floor", pa.array([-math.inf] * len(sample))
    )
    pairs = _rerank(
        entries.append_column("bucket", [[0] * len(batch)]), query_probes, index, count
    )
    rows = np.searchsorted(entries["vec_id"], pairs["vec_id"])
    yield from pairs.append_column(
        "embedding", entries["embedding"].take(rows)
    ).to_batches()


def _cell_sizes(batch: pa.RecordBatch, index: LshIndex) -> Iterator[pa.RecordBatch]:
    vectors = index.matrix(batch["embedding"])
    for table in range(len(index.tables)):
        cells, sizes = np.unique_counts(
            index.cells(table, index.buckets(table, vectors))
        )
        yield pa.record_batch({"cell": cells, "size": sizes})


def _build_index_entries(
    batch: pa.RecordBatch, index: LshIndex, tables: range
) -> Iterator[pa.RecordBatch]:
    vectors = index.matrix(batch["embedding"])
    for table in tables:
        buckets = index.buckets(table, vectors)
        cells = pa.array(index.cells(table, buckets))
        yield batch.append_column("cell", cells).append_column(
            "bucket", pa.array(buckets)
        )


def _build_query_probes(
    batch: pa.RecordBatch, index: LshIndex, tables: range
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per query and cell, listing the buckets to probe in that cell."""
    chunk_size = max(1, _SCORE_BATCH_SIZE // 4 // index.probes)
    for chunk in (
        batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
    ):
        queries = index.matrix(chunk["embedding"])
        for table in tables:
            probed = index.probed(table, queries)
            cell_order = np.argsort(index.cells(table, probed), axis=1, kind="stable")
            query_idx = np.repeat(np.arange(len(probed)), probed.shape[1])
            probed = np.take_along_axis(probed, cell_order, 1).ravel()
            cells = index.cells(table, probed)
            run_starts, _ = runs(is_run_start(query_idx, cells))
            probes = pa.ListArray.from_arrays(
                np.append(run_starts, len(probed)), probed
            )
            query_cells = chunk.take(query_idx[run_starts]).append_column(
                "cell", pa.array(cells[run_starts])
            )
            yield query_cells.append_column("probes", probes)


def _rerank(
    entries: pa.Table, query_probes: pa.Table, index: LshIndex, count: int
) -> pa.Table:
    """Return each query's top ``count`` matches in its probed buckets, pruned by its ``floor``."""
    query_ids = query_probes["vec_id"].to_numpy()
    top_k = _TopKCandidates(query_probes["floor"].to_numpy(), count)
    if entries.num_rows and query_probes.num_rows:
        entries = entries.sort_by("bucket")
        vector_ids = entries["vec_id"].to_numpy()
        buckets = entries["bucket"].to_numpy()
        vectors = index.matrix(entries["embedding"])
        queries = index.matrix(query_probes["embedding"])
        # Matrix multiplication rounding varies by position, so use it only to prefilter pairs.
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        for query_rows, start, stop in _iter_probe_blocks(
            buckets, query_probes["probes"].combine_chunks()
        ):
            scores = queries[query_rows] @ vectors[start:stop].T
            thresholds = top_k.floor[query_rows]
            if stop - start > count + 1 and np.isneginf(thresholds).any():
                thresholds = np.maximum(
                    thresholds, np.partition(scores, -count - 1)[:, -count - 1]
                )
            query_idx, vector_idx = np.nonzero(
                scores >= (thresholds - tolerance[query_rows])[:, None]
            )
            query_idx = query_rows[query_idx]
            vector_idx = vector_idx + start
            exact_scores = np.cumsum(queries[query_idx] * vectors[vector_idx], axis=1)[
                :, -1
            ]
            is_not_self = query_ids[query_idx] != vector_ids[vector_idx]
            top_k.add(
                query_idx[is_not_self],
                vector_ids[vector_idx[is_not_self]],
                exact_scores[is_not_self],
            )
    query_idx, vec_id, score = top_k.settle()
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": vec_id, "score": score}
    )


def _iter_probe_blocks(
    buckets: np.ndarray, probes: pa.ListArray
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield each probed bucket's query indices and row range in ``buckets``, in bounded blocks."""
    order = np.argsort(probes.flatten(), kind="stable")
    probed = np.asarray(probes.flatten())[order]
    query_rows = np.asarray(probes.value_parent_indices())[order]
    block_size = math.isqrt(_SCORE_BATCH_SIZE // 8)
    for start, length in zip(*runs(is_run_start(probed)), strict=True):
        bucket_start, bucket_stop = (
            buckets.searchsorted(probed[start], side) for side in ("left", "right")
        )
        for row in range(bucket_start, bucket_stop, block_size):
            for i in range(start, start + length, block_size):
                yield query_rows[i : min(i + block_size, start + length)], row, min(
                    row + block_size, bucket_stop
                )


class _TopKCandidates:
    """Running top-k candidates per query, with ``floor`` as the minimum score to qualify."""

    def __init__(self, thresholds: np.ndarray, count: int):
        self.floor = thresholds.copy()
        self._count = count
        self._waiting = 0
        self._parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def add(self, query_idx: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        self._parts.append((query_idx, vec_id, score))
        self._waiting += len(query_idx)
        if self._waiting > 2 * len(self.floor) * self._count:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, vec_id, score = map(np.concatenate, zip(*self._parts, strict=True))
        order = np.lexsort([vec_id, -score, query_idx])
        rank = ragged_range(runs(is_run_start(query_idx[order]))[1])
        top_k_idx = order[rank < self._count]
        kth_idx = order[rank == self._count - 1]
        np.maximum.at(self.floor, query_idx[kth_idx], score[kth_idx])
        self._parts, self._waiting = [
            (query_idx[top_k_idx], vec_id[top_k_idx], score[top_k_idx])
        ], 0
        return self._parts[0]
