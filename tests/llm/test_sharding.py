"""Tests for Hilbert curve indexing, balanced sharding and file pruning."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import assert_extra_columns_preserved, documents, edge_case_rows
from tests.support import rows_of
from viewloom.llm import queries, sharding


def rows_per_shard(sharded):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows_of(sharded, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    curve_indices = [
        index for *_, index in rows_of(sharded, "shard", "slot", "curve_index")
    ]
    assert curve_indices == sorted(curve_indices)
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    columns = list("vwxyz"[:dimensions])
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    grid_df = spark.createDataFrame(pa.table(dict(zip(columns, cells.T, strict=True))))
    ordered_cells = np.array(
        rows_of(
            grid_df.select(
                sharding.hilbert_index(columns, bits).alias("index"), *columns
            )
        )
    )
    assert ordered_cells[:, 0].tolist() == list(range(len(cells)))
    assert set(np.abs(np.diff(ordered_cells[:, 1:], axis=0)).sum(axis=1)) == {1}


def test_sample_shards_have_balanced_row_counts(spark, sample_dir, sample_documents):
    sharded = queries.hilbert_shards(spark, sample_dir).toArrow()
    counts = rows_per_shard(sharded)
    assert (
        sorted(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    texts = {doc["doc_id"]: doc["text"].encode() for doc in sample_documents}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert rows_of(sharded, "doc_id", "size", "text_crc32") == expected


def test_byte_balanced_shards_are_pruned_on_every_dimension(spark, tmp_path):
    rng, doc_count = random.Random(1), 3000
    texts = ["x" * rng.randrange(300) for _ in range(doc_count)]
    years, scores = ([rng.randrange(100) for _ in range(doc_count)] for _ in range(2))
    docs_df = documents(spark, texts, year=years, score=scores)
    sharded_df = sharding.assign_shards(docs_df, 16, ["year", "score"], balance="bytes")
    sharding.write_shards(sharded_df, str(tmp_path), ["year", "score"])

    stored = sharding.read_shards(spark, str(tmp_path), {}).toArrow()
    shard_sizes = Counter()
    assert sum(rows_per_shard(stored).values()) == doc_count
    for shard, size in rows_of(stored, "shard", "size"):
        shard_sizes[shard] += size
    assert all(
        abs(size - shard_sizes.total() / 16) <= 308 for size in shard_sizes.values()
    )
    for column, values in [("year", years), ("score", scores)]:
        filtered_df = sharding.read_shards(spark, str(tmp_path), {column: (5, 15)})
        assert len(filtered_df.inputFiles()) <= 7
        assert filtered_df.count() == sum(5 <= value <= 15 for value in values)


def test_large_shard_is_split_into_sorted_files_pruned_individually(spark, tmp_path):
    sharded_df = spark.sql(
        "SELECT 0 shard, id slot, id year, 'extra' part FROM range(250)"
    )
    sharding.write_shards(
        sharded_df.repartition(3), str(tmp_path), ["year"], rows_per_file=100
    )
    files = sorted(tmp_path.glob("data/*/*.parquet"))
    slots = [pq.ParquetFile(path).read()["slot"].to_pylist() for path in files]
    assert slots == [list(range(0, 100)), list(range(100, 200)), list(range(200, 250))]

    filtered_df = sharding.read_shards(spark, str(tmp_path), {"year": (120, 121)})
    assert rows_of(filtered_df) == [(0, 120, 120, "extra"), (0, 121, 121, "extra")]
    assert len(filtered_df.inputFiles()) == 1
    assert sharding.read_shards(spark, str(tmp_path), {"year": (300, 400)}).isEmpty()


def test_assigns_slot_to_every_edge_case_row(odd_docs):
    sharded = sharding.assign_shards(odd_docs, 24).toArrow()
    assert_extra_columns_preserved(sharded, replaced=["size", "shard"])
    assert list(rows_per_shard(sharded).values()) == [1] * len(edge_case_rows())


def test_empty_input_produces_no_shards(spark, no_docs, tmp_path):
    sharded_df = sharding.assign_shards(no_docs, 24)
    sharding.write_shards(sharded_df, str(tmp_path))
    assert (
        sharded_df.isEmpty()
        and sharding.read_shards(spark, str(tmp_path), {}).isEmpty()
    )
