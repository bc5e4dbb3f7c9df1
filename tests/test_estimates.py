"""Tests that sketches, samples and iterative scores stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import collect_as_dict, sql_definition_rows, exact_pagerank, rows_of
from viewloom.behaviour.queries import series_flow_rank
from viewloom.curation.catalogue import sample_shows
from viewloom.curation.queries import sample_show_titles
from viewloom.marts import queries, sketches


@pytest.fixture(params=["sample_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_series_reach_is_within_tolerance_for_every_period(spark, folder):
    viewers = defaultdict(list)
    for view in sql_definition_rows(folder, "views_per_period"):
        if view["series_name"] is not None:
            viewers[view["series_name"], view["grain"], view["period_start"]].append(
                view["user_id"]
            )
            if view["grain"] == "day":
                viewers[view["series_name"], "all", None].append(view["user_id"])
    actual = {
        row[:3]: row[3:] for row in rows_of(queries.approx_series_reach(spark, folder))
    }
    assert actual == {
        key: (len(ids), approx_count(len(set(ids)))) for key, ids in viewers.items()
    }


def test_rolling_windows_count_calendar_days(spark, folder):
    viewers = defaultdict(list)
    for view in sql_definition_rows(folder, "views"):
        viewers[view["device_type"], view["viewing_date"]].append(view["user_id"])

    def count_active_users(device, day, days):
        window = (
            viewers.get((device, day - timedelta(offset)), []) for offset in range(days)
        )
        return approx_count(len(set().union(*window)))

    actual = {
        row[:2]: row[2:]
        for row in rows_of(queries.approx_rolling_active_users(spark, folder))
    }
    assert actual == {
        key: (len(ids), *(count_active_users(*key, days) for days in (1, 7, 28)))
        for key, ids in viewers.items()
    }


def test_sketches_stay_small_and_merge_at_high_cardinality(spark):
    views = spark.range(600_000).selectExpr(
        "'hit' AS series_name",
        "string(id % 200000) AS user_id",
        "date_add(DATE '2025-11-01', int(id % 3)) AS viewing_date",
    )
    daily_df = sketches.build_daily_sketches(views, "series_name")
    assert max(len(sketch) for (sketch,) in rows_of(daily_df, "viewers")) < 17_000
    reach = sketches.estimate_reach_by_period(daily_df, "series_name").filter(
        "grain = 'all'"
    )
    assert reach.first().approx_viewers == approx_count(200_000)


def test_empty_user_id_counts_as_viewer(spark):
    views = spark.sql(
        "SELECT 'pc' AS device_type, '' AS user_id, DATE '2025-11-01' AS viewing_date"
    )
    daily_df = sketches.build_daily_sketches(views, "device_type")
    assert (
        sketches.estimate_rolling_active_users(daily_df, "device_type")
        .first()
        .active_1d
        == 1
    )


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    durations = defaultdict(list)
    for view in sql_definition_rows(folder, "views"):
        durations[view["content_id"]].append(view["watch_duration_seconds"])
    result = rows_of(queries.approx_watch_time_quantiles(spark, folder))
    assert {row[0]: row[1] for row in result} == {
        key: len(vals) for key, vals in durations.items()
    }
    for content_id, _, *estimates in result:
        non_null = [value for value in durations[content_id] if value is not None]
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in (non_null or [None])
            assert sum(value < estimate for value in non_null) <= (
                quantile + 0.01
            ) * len(non_null)
            assert sum(value <= estimate for value in non_null) >= (
                quantile - 0.01
            ) * len(non_null)


def assert_heavy_hitters(result, counts):
    totals = Counter()
    for (platform, _), count in counts.items():
        totals[platform] += count
    actual = {row[:2]: row[2:] for row in rows_of(result)}
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    }
    for key, (estimate, total) in actual.items():
        assert total == totals[key[0]]
        assert counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.001 * total


def test_flow_rank_matches_exact_pagerank(spark, folder):
    views = [
        view
        for view in sql_definition_rows(folder, "views")
        if view["series_name"] is not None
    ]
    views.sort(
        key=lambda view: (view["user_id"], view["start_timestamp"], view["session_id"])
    )
    edges = [
        (prev["series_name"], curr["series_name"], 1)
        for prev, curr in zip(views, views[1:])
        if prev["user_id"] == curr["user_id"]
        and prev["series_name"] != curr["series_name"]
    ]
    out_degree = Counter(edge[0] for edge in edges)
    in_degree = Counter(edge[1] for edge in edges)
    scores = exact_pagerank(sorted({view["series_name"] for view in views}), edges)
    assert rows_of(series_flow_rank(spark, folder)) == [
        (name, in_degree[name], out_degree[name], pytest.approx(score, rel=1e-4))
        for name, score in scores.items()
    ]


def test_sample_of_small_catalogue_contains_all_shows_and_nothing_else(
    spark, messy_dir
):
    sample = rows_of(sample_show_titles(spark, messy_dir))
    assert [row[0] for row in sample] == list(range(1, sample[0][3] + 1))
    assert all(
        title_id % 5 == 0 and title is not None for _, title_id, title, _ in sample
    )


def test_sample_is_uniform_and_depends_on_seed_but_not_partitioning(spark):
    titles = spark.range(20_000).selectExpr(
        "id AS title_id", "'t' AS title", "'SHOW' AS title_type"
    )
    sample = collect_as_dict(
        sample_shows(titles, 2_000, seed=42), "draw_no", "title_id"
    )
    assert sample == collect_as_dict(
        sample_shows(titles.repartition(7), 2_000, 42), "draw_no", "title_id"
    )
    assert sample != collect_as_dict(
        sample_shows(titles, 2_000, seed=43), "draw_no", "title_id"
    )
    deciles = Counter(title_id // 2_000 for title_id in set(sample.values()))
    assert sum(deciles.values()) == 2_000 and all(
        150 < count < 250 for count in deciles.values()
    )
