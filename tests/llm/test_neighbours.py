"""Tests for inner-product search: probe order, recall and exact scores."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import run_sql_definition, with_conflicting_columns
from tests.support import rows_of
from viewloom.llm import neighbours, queries
from viewloom.llm.neighbours import nearest_neighbours
from viewloom.llm.stable_hashing import HashTables

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    tables = HashTables.draw(64, 1, 8, seed=0)
    points, noise = (
        x / np.linalg.norm(x, axis=1, keepdims=True)
        for x in rng.normal(size=(2, 4000, 64))
    )
    probes = tables.probes(0, points, 32, cosine=0.8)
    hit_rates = (probes == tables.buckets(0, 0.8 * points + 0.6 * noise)[:, None]).mean(
        axis=0
    )
    assert all(len(set(row)) == 32 for row in probes)
    assert (
        hit_rates[0]
        > hit_rates[1:4].mean()
        > hit_rates[4:16].mean()
        > hit_rates[16:].mean()
        > 0
    )


@pytest.mark.parametrize("most_probes", [neighbours.MOST_PROBES, 1])
def test_sample_search_has_high_recall(spark, sample_dir, monkeypatch, most_probes):
    monkeypatch.setattr(neighbours, "MOST_PROBES", most_probes)
    actual = rows_of(queries.nearest_embeddings(spark, sample_dir))
    expected = rows_of(run_sql_definition(sample_dir, "largest_inner_products"))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    scores = {(query, vec_id): score for query, _, vec_id, score in expected}
    errors = [
        score - scores[query, vec_id]
        for query, _, vec_id, score in actual
        if (query, vec_id) in scores
    ]
    assert len(errors) >= 0.9 * len(expected) and np.abs(errors).max() < 1e-12


def test_recall_generalises_with_tiling_varying_norms_and_dense_clusters(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 1.5, (3000, 1))
    matrix[::3] = matrix[0] + rng.normal(0, 0.01, (1000, 16))
    matrix[1::10] = matrix[1]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(matrix)})
    )
    limits = {
        "tuning_queries": 60,
        "vectors_per_tile": 700,
        "queries_per_tile": 100,
        "tables": 4,
    }
    results_by_query = defaultdict(list)
    for query, _, *result in rows_of(
        nearest_neighbours(df, df.filter("vec_id % 19 = 0"), 10, **limits)
    ):
        results_by_query[query].append(tuple(result))
    vectors, hits = dict(enumerate(matrix)), 0
    for query, results in results_by_query.items():
        assert len(results) == 10 and results == sorted(
            results, key=lambda pair: (-pair[1], pair[0])
        )
        assert all(
            score == pytest.approx(matrix[query] @ matrix[key])
            for key, score in results
        )
        hits += len(
            dict(results).keys()
            & dict(brute_force.exact_nearest_neighbours(vectors, query, 10)).keys()
        )
    assert len(results_by_query) == 158 and hits >= 0.9 * 1580


def test_results_are_independent_of_tables_per_pass_even_with_ties(spark):
    matrix = np.random.default_rng(2).integers(-2, 3, (1500, 8)).astype(float)
    df = spark.createDataFrame(
        pa.table({"vec_id": range(1500), "embedding": list(matrix)})
    )
    query_df = df.filter("vec_id % 10 = 0")
    multi_pass, single_pass = (
        rows_of(
            nearest_neighbours(df, query_df, 10, tables=3, tables_per_pass=per_pass)
        )
        for per_pass in (1, 3)
    )
    assert multi_pass == single_pass and len(single_pass) == 1500


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 5.0]),
        (7, [2.0]),
        (7, [2.0]),
        (8, [-1.0, 1.0]),
        (8, [-3.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [9.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 1), (None, [5.0, 5.0])]
    vectors = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    actual = nearest_neighbours(vectors, vectors.filter("vec_id < 7"))
    assert rows_of(actual) == [(0, 1, 7, 2.0), (0, 2, 9, 2.0), (0, 3, 8, -1.0)]


def test_empty_input_returns_empty_result(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).isEmpty()
