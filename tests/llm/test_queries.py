"""Tests for behaviour shared by all built-in corpus queries."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from viewloom.llm import queries

TABLES = ("documents", "labels", "pages", "embeddings")


@pytest.mark.parametrize("rows", [0, 2], ids=["empty", "only nulls"])
def test_queries_handle_empty_and_all_null_tables(spark, sample_dir, tmp_path, rows):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}] * rows, schema), tmp_path / f"{name}.parquet"
        )

    def count_rows(query):
        return query(spark, str(tmp_path)).toArrow().num_rows

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = dict(
            zip(
                queries.READY_MADE,
                pool.map(count_rows, queries.READY_MADE),
                strict=True,
            )
        )
    assert counts.pop(queries.nearest_embeddings) == 0
    assert set(counts.values()) == {rows}
