"""Tests for the shuffles, writes and task sizes of the large jobs."""

import re
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests import support
from viewloom.ml import recommend
from viewloom.models import enriched
from viewloom.operators import joins, ranking
from viewloom.plans import build
from viewloom.queries import discover_queries
from viewloom.session import apply_runtime_settings
from viewloom.storage import buckets
from viewloom.workspace import open_models

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    """Input feeds with three cumulative log deliveries, each twice the size of the previous one."""
    sessions = [
        support.session(
            f"s{n}",
            f"2025-11-0{1 + n % 2} {n % 24:02}:{n % 60:02}",
            user_id=f"u{n % 7}",
            content_id=f"e{n % 7 * 2 + n % 5}",
            ingestion_date=date(2025, 11, day),
        )
        for day, count in ((28, 40), (29, 80), (30, 160))
        for n in range(count)
    ]
    return support.write_tables(
        tmp_path_factory.mktemp("feeds"),
        raw_viewing_logs=sessions,
        raw_users=[support.make_user(f"u{n}") for n in range(6)],
        raw_contents=[
            support.make_episode(f"e{n}", series_name=f"Series {n // 4}")
            for n in range(17)
        ],
        raw_social_mentions=[
            support.make_mention("m1"),
            support.make_mention("m1", likes_count=5),
        ],
        erasure_requests=[{"request_id": 1, "user_id": "u1"}],
    )


@pytest.fixture
def writes(spark, monkeypatch):
    """Record the columns and planned shuffle keys of each DataFrame that is written."""
    df_class = type(spark.range(0))
    recorded_writes = []
    original_write = df_class.write.fget

    def spy_write(df):
        recorded_writes.append((set(df.columns), get_shuffle_keys(df)))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    return recorded_writes


def get_shuffle_keys(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in exchanges]


def count_shuffles_by_key(writes, key, *columns):
    """For each write containing ``columns``, count the shuffles whose keys include ``key``."""
    plans = [
        plan for written_columns, plan in writes if written_columns.issuperset(columns)
    ]
    return [sum(key in keys for keys in plan) for plan in plans]


def assert_matches_sql_definition(spark, folder, query_name):
    expected = support.run_sql(folder, support.sql_definition(query_name))
    support.assert_same_rows(QUERIES[query_name](spark, folder), expected)


def test_bucketing_is_skipped_for_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(buckets, "MOST_ROWS_PER_BUCKET", 50)
    df = spark.range(100).selectExpr("greatest(id, 60) AS key")
    with buckets.bucketed(df, "key") as result_df:
        assert result_df is df


def test_id_tables_use_zstd_compression(spark, warehouse):
    df = spark.range(100, numPartitions=1).selectExpr("md5(string(id)) AS key")
    (path,) = warehouse.publish("marts", "keys", df).inputFiles()
    assert (
        pq.read_metadata(urlparse(path).path).row_group(0).column(0).compression
        == "ZSTD"
    )


@pytest.mark.parametrize("most_keys", [0, 10])
def test_deduplication_keeps_same_rows_with_or_without_broadcast(
    spark, monkeypatch, most_keys
):
    monkeypatch.setattr(ranking, "MOST_BROADCAST_KEYS", most_keys)
    # Hashing skips nulls, so the last two keys collide.
    expected = [
        ("a", "a", 1),
        ("b", "b", 1),
        (None, None, 1),
        ("c", None, 1),
        (None, "c", 2),
    ]
    duplicates = [("a", "a", 1), ("a", "a", 2), (None, None, 3)]
    df = spark.createDataFrame(
        duplicates + expected, "one string, two string, place long"
    )
    deduplicated_df = ranking.keep_first_of_repeats(df, ["one", "two"], ["place"])
    support.assert_same_rows(
        deduplicated_df, spark.createDataFrame(expected, df.schema)
    )


@pytest.mark.parametrize(("most_bytes", "expected"), [(1016, 0), (1015, 2)])
def test_broadcast_threshold_uses_measured_table_size(
    spark, monkeypatch, most_bytes, expected
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", most_bytes)
    df, lookup_df = (
        spark.createDataFrame([("k" * 1000,)], "key string") for _ in range(2)
    )
    assert (
        len(get_shuffle_keys(df.join(joins.broadcast_if_small(lookup_df), "key")))
        == expected
    )


def test_large_session_batch_is_shuffled_and_written_once(spark, feeds, writes):
    assert_matches_sql_definition(spark, feeds, "stream_enriched_upsert")
    assert count_shuffles_by_key(writes, "session_id", "batch") == [1, 1, 1]


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """A SparkSession that sizes tasks by bytes only, as when the input saturates all cores."""
    monkeypatch.setattr("viewloom.session._is_single_machine", lambda _: False)
    cluster_spark = spark.newSession()
    cluster_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    cluster_spark.conf.set("spark.sql.shuffle.partitions", "16")
    return apply_runtime_settings(cluster_spark)


def make_large_views(spark):
    """Build synthetic views with IDs long enough to produce about 25 MB of shuffle data."""
    long_id = (
        "array_join(transform(sequence(1, 20), n -> sha2(concat(id, '-', n), 512)), '')"
    )
    return spark.range(10_000).selectExpr(
        f"{long_id} AS user_id",
        "string(id % 9) AS content_id",
        "DATE '2025-11-01' AS viewing_date",
        "'pc' AS device_type",
        "'Original' AS production_type",
        "600L AS watch_duration_seconds",
        "1D AS completion_rate",
    )


def test_large_batch_shuffles_facts_once_each_for_log_and_visits(spark, feeds, writes):
    assert_matches_sql_definition(spark, feeds, "stream_user_visits")
    assert count_shuffles_by_key(writes, "user_id", "session_id", "week") == [1, 1, 1]
    assert count_shuffles_by_key(writes, "user_id", "first_start") == [1, 1, 1]


def test_build_cleans_only_required_feeds(spark, feeds, warehouse, writes):
    models = open_models(spark, feeds)
    build.build_tables(
        warehouse, models, warehouse.run_log("build"), only=["dim_users"]
    )
    assert models.dim_users.count() == 6
    assert not any("content_id" in written_columns for written_columns, _ in writes)


def test_recommendations_use_integer_ids_and_match_string_id_results(
    spark, feeds, warehouse, monkeypatch
):
    views = open_models(spark, feeds).views
    original_fn = recommend.recommend
    seen_dtypes = set()
    starts = views.groupBy("user_id", "series_name").agg({"start_timestamp": "min"})
    history = recommend.build_watch_sequence(
        starts.toDF("user_id", "series_name", "first_start")
    )
    expected = original_fn(
        history, recommend.recommend_popular_unseen(history, 2), 2
    ).toArrow()

    def spy_recommend(history, *args):
        seen_dtypes.update(dtype for _, dtype in history.dtypes)
        return original_fn(history, *args)

    monkeypatch.setattr(recommend, "recommend", spy_recommend)
    monkeypatch.setattr(recommend, "NEIGHBOURS_PER_PAGE", 1)
    published_df = recommend.publish_recommendations(warehouse, views, support.TODAY, 2)
    support.assert_same_rows(published_df, expected)
    assert seen_dtypes == {"bigint"} and expected.num_rows == 12


def test_series_viewers_aggregation_shuffles_once(spark):
    day1, day2 = date(2025, 11, 1), date(2025, 11, 2)
    rows = [("a", day1, "e1"), ("a", day2, "e1"), ("a", day2, "e2"), ("a", day2, "e2")]
    rows += [("b", None, "e1"), ("b", None, None), ("b", None, "e3"), ("b", day1, "e2")]
    views = spark.createDataFrame(
        rows, "user_id string, viewing_date date, content_id string"
    )
    viewers = enriched.aggregate_series_viewers(
        views.selectExpr("*", "'Renard' AS series_name")
    )
    assert len(get_shuffle_keys(viewers)) == 1
    assert support.rows_of(viewers) == [("Renard", "a", 2), ("Renard", "b", 3)]


def test_star_schema_checks_join_sessions_without_shuffle(spark, feeds, writes):
    assert_matches_sql_definition(spark, feeds, "mart_test_suite")
    assert count_shuffles_by_key(writes, "_hash", "_hash") == [1]
    assert count_shuffles_by_key(writes, "_route", "user_country") == [0]
    assert count_shuffles_by_key(writes, "user_id", "total_viewers") == [1]


def test_star_schema_checks_materialise_sessions_once(spark, feeds, writes):
    assert_matches_sql_definition(spark, feeds, "mart_test_suite")
    assert (
        sum("start_timestamp" in written_columns for written_columns, _ in writes) == 1
    )
    assert not any("mention_text" in written_columns for written_columns, _ in writes)
    assert count_shuffles_by_key(writes, "_route", "failing_rows") == [0]


def test_binge_alert_counts_and_timestamps_share_one_aggregation(spark, feeds, writes):
    assert support.sql_definition_rows(feeds, "stream_binge_alerts")
    assert_matches_sql_definition(spark, feeds, "stream_binge_alerts")
    assert count_shuffles_by_key(writes, "user_id", "reached_at") == [2, 2, 2]


def test_logged_sessions_are_counted_without_shuffling_by_session_id(
    spark, feeds, writes
):
    assert_matches_sql_definition(spark, feeds, "stream_buzz_and_views")
    assert count_shuffles_by_key(writes, "session_id", "likes") == [0, 0, 0]
