"""Compare the generic operators with brute-force results on small random inputs with a hot key."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import collect_as_dict, exact_pagerank, rows_of
from viewloom.operators import ordered
from viewloom.operators.graphs import connected_components, pagerank
from viewloom.operators.near_text import NUM_SEGMENTS, find_one_edit_pairs
from viewloom.operators.overlap import Overlaps


@pytest.fixture(params=["plain", "sliced"])
def events(request):
    """Return ordered (key, position, value) rows, for both plain and sliced windowing."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 5 + list("abcdefghijklmno")
    return [
        (rng.choice(keys), position, rng.choice([0, 1, 5, None]))
        for position in range(150)
    ]


def make_events_df(spark, events):
    return spark.createDataFrame(events[::-1], "key string, position int, value int")


def test_with_previous_lags_values_per_key(spark, events):
    last_by_key, expected = {}, {}
    for key, position, value in events:
        expected[position], last_by_key[key] = last_by_key.get(key), value
    result_df = ordered.with_previous(
        make_events_df(spark, events), ["key"], ["position"], "was", "value"
    )
    assert collect_as_dict(result_df, "position", "was") == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_continue_across_slices(spark, events, keys):
    totals, expected = defaultdict(int), {}
    for key, position, value in events:
        totals[key if keys else None] += value or 0
        expected[position] = totals[key if keys else None]
    events_df = make_events_df(spark, events).fillna(0)
    result_df = ordered.with_running_total(
        events_df, keys, ["position"], "total", "value"
    )
    assert result_df.columns == [*events_df.columns, "total"]
    assert collect_as_dict(result_df, "position", "total") == expected


def test_runs_continue_across_slices(spark, events):
    expected_runs, open_runs = [], {}
    for key, position, _ in events:
        if key not in open_runs or position - open_runs[key][-1] > 8:
            open_runs[key] = []
            expected_runs.append((open_runs[key],))
        open_runs[key].append(position)
    result_df = ordered.summarise_runs(
        make_events_df(spark, events),
        keys=["key"],
        order=["position"],
        remember=["position"],
        continues=expr("position - previous.position <= 8"),
        aggregates=[expr("sort_array(collect_list(position)) AS positions")],
    )
    assert rows_of(result_df, "positions") == expected_runs


def test_window_splits_hot_key_across_tasks(spark, set_conf):
    set_conf(ordered.SLICE_ROWS_SETTING, "500")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(20_000).selectExpr("'guest' AS key", "id")
    result_df = ordered.with_previous(skewed_df, ["key"], ["id"], "was", "id")
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        F.count("was").alias("rows")
    )
    assert max(rows_of(partition_counts_df, "rows")) < (10_000,)


@pytest.mark.parametrize(
    "min_shared, min_similarity", [(2, 0.0), (5, 0.0), (5, 0.2), (3, 0.5)]
)
def test_overlaps_match_set_intersections(spark, min_shared, min_similarity):
    rng = random.Random(2)
    groups = defaultdict(set)
    groups_per_member = [40, 40, 30, 25, 20, 18] + [
        rng.randint(1, 9) for _ in range(50)
    ]
    for member, num_groups in enumerate(groups_per_member):
        for group in rng.sample(range(40), num_groups):
            groups[f"g{group}"].add(f"m{member}")
    expected = [
        (first, second, len(left & right), len(left & right) / len(left | right))
        for (first, left), (second, right) in itertools.combinations(
            sorted(groups.items()), 2
        )
    ]
    expected = [
        row for row in expected if row[2] >= min_shared and row[3] >= min_similarity
    ]
    memberships = [
        (group, member) for group, members in groups.items() for member in members
    ]
    memberships_df = spark.createDataFrame(memberships, "group string, member string")
    assert expected
    overlaps = Overlaps(memberships_df, min_shared, tile_size=4, most_busy=8)
    assert rows_of(overlaps.at_least(min_similarity)) == expected
    assert rows_of(overlaps.closest(3), "first", "rank", "second") == closest(
        groups, min_shared, 3
    )


def closest(groups, min_shared, count):
    top_matches = []
    for name, members in sorted(groups.items()):
        candidates = [
            (
                -len(members & other_members) / len(members | other_members),
                -len(members & other_members),
                other_name,
            )
            for other_name, other_members in groups.items()
            if other_name != name and len(members & other_members) >= min_shared
        ]
        top_matches += [
            (name, rank, candidate[2])
            for rank, candidate in enumerate(sorted(candidates)[:count], 1)
        ]
    return top_matches


def test_members_of_every_group_do_not_cause_candidate_pair_explosion(spark):
    rng, num_groups = random.Random(3), 400
    groups = {
        f"g{n:03}": {f"everywhere{m}" for m in range(20)} for n in range(num_groups)
    }
    for member in range(14_000):
        primary_group = rng.randrange(num_groups)
        for group in {primary_group, primary_group // 4 * 4 + rng.randrange(4)}:
            groups[f"g{group:03}"].add(f"m{member}")
    memberships = [
        (group, member) for group, members in groups.items() for member in members
    ]
    overlaps = Overlaps(
        spark.createDataFrame(memberships, "group string, member string"), 5
    )

    assert overlaps.candidates_for(0.2).count() < num_groups**2 / 2 / 10
    assert overlaps.candidates_for_closest(5).count() < num_groups**2 / 2 / 10
    assert rows_of(overlaps.closest(5), "first", "rank", "second") == closest(
        groups, 5, 5
    )
    assert rows_of(overlaps.at_least(0.2), "first", "second") == [
        (first, second)
        for (first, left), (second, right) in itertools.combinations(
            sorted(groups.items()), 2
        )
        if 5 * len(left & right) >= len(left | right)
    ]


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(first, second)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("segments", [16, NUM_SEGMENTS])
def test_finds_one_edit_pairs_at_any_position(spark, segments):
    rng, alphabet = random.Random(3), "abé🎉"
    known_texts = {
        "".join(rng.choices(alphabet, k=length))
        for length in [1, 2, 3, 15, 16, 17, 70] * 3
    }
    typed_texts = {
        text[:i] + inserted + text[i + num_removed :]
        for text in known_texts
        for i in range(len(text) + 1)
        for inserted in ("", "é", "🎉", "ba")
        for num_removed in (0, 1, 2)
    } - {""}
    pairs_df = find_one_edit_pairs(
        spark.createDataFrame([(text,) for text in typed_texts], "typed string"),
        spark.createDataFrame([(text,) for text in known_texts], "known string"),
        segments,
    )
    assert rows_of(pairs_df) == sorted(
        (t, k) for t in typed_texts for k in known_texts if is_one_edit_apart(t, k)
    )


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [
            (0, 1, 1),
            (1, 0, 1),
            (2, 0, 5),
            (2, 3, 1),
            (4, 5, 2),
            (5, 6, 1),
            (6, 4, 9),
            (6, 2, 1),
        ],
    ],
    ids=["no edges", "cycles and sinks"],
)
def test_pagerank_matches_exact_scores_within_tolerance(spark, edges):
    scores_df = pagerank(
        spark.range(9).toDF("node"),
        spark.createDataFrame(edges, "source long, target long, weight long"),
    )
    assert collect_as_dict(scores_df, "node", "score") == pytest.approx(
        exact_pagerank(range(9), edges), rel=1e-4
    )


def test_connected_components_span_long_chains_and_stars(spark):
    chain = [(node, node + 1) for node in range(199)]
    star = [(200, leaf) for leaf in range(201, 300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (301, 300), (300, 301)], "source int, target int"
    )
    nodes_by_component = defaultdict(list)
    for node, component in rows_of(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(200)),
        list(range(200, 300)),
        [300, 301],
    ]


def test_query_planning_stays_fast_across_iterations_on_very_long_chain(spark):
    chain_df = spark.range(200_000).selectExpr("id AS source", "id + 1 AS target")
    component_sizes_df = connected_components(chain_df).groupBy("component").count()
    assert rows_of(component_sizes_df, "count") == [(200_001,)]
