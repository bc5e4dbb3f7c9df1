"""Tests that models outperform their baselines on held-out data, without data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    collect_as_dict,
    sql_definition_rows,
    make_episode,
    make_mention,
    rows_of,
    session,
    make_user,
    write_tables,
)
from viewloom.ml import churn, forecast, queries, recommend, segments, sentiment, topics
from viewloom.ml.queries import LABELS_CUT_OFF, VIEWS_CUT_OFF
from viewloom.ml.store import model_path
from viewloom.sources.dataset import Dataset
from viewloom.sources.feeds import GENRES
from viewloom.workspace import open_models, get_session_warehouse


@pytest.fixture(params=["sample_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def views_with_and_without_future(spark, messy_dir):
    views = open_models(spark, messy_dir).compute("viewing_enriched").views
    return views, views.filter(col("viewing_date") < VIEWS_CUT_OFF)


def get_last_event_details(spark, job):
    return get_session_warehouse(spark).runs(job)[-1].events()[-1]["details"]


def test_sentiment_classifier_beats_keyword_baseline(spark, sample_dir):
    result = rows_of(queries.sentiment_classifier(spark, sample_dir))
    baseline = {
        r["mention_id"]: r["sentiment_class"]
        for r in sql_definition_rows(sample_dir, "mention_sentiment")
    }
    assert len(result) == len(baseline)
    held_out = [row for row in result if row[1] is not None and not row[2]]
    accuracy = np.mean([label == predicted for _, label, _, predicted in held_out])
    keyword_accuracy = np.mean(
        [label == baseline[mention_id] for mention_id, label, _, _ in held_out]
    )
    assert accuracy >= max(0.85, keyword_accuracy + 0.1)
    assert get_last_event_details(spark, "sentiment_classifier") == pytest.approx(
        {
            "held_out": len(held_out),
            "accuracy": accuracy,
            "keyword_accuracy": keyword_accuracy,
        }
    )


def test_future_labels_do_not_leak_into_sentiment_model(spark, warehouse, messy_dir):
    mentions = open_models(spark, messy_dir).base_social_media
    labels = Dataset(spark, messy_dir).table("mention_labels")
    log = warehouse.run_log("tone")
    full = sentiment.classify_mentions(
        mentions, labels, LABELS_CUT_OFF, warehouse.run_log("tone")
    )
    training_labels = full.filter("is_training").select(*labels.columns)
    train_only = sentiment.classify_mentions(
        mentions, training_labels, LABELS_CUT_OFF, log
    )
    reloaded = sentiment.predict(
        LogisticRegressionModel.load(model_path(log)), mentions
    )
    classes = [
        collect_as_dict(df, "mention_id", "predicted_class")
        for df in (full, train_only, reloaded)
    ]
    assert classes[0] == classes[1] == classes[2]
    assert set(classes[0].values()) <= {0, 1, 2}


@pytest.mark.parametrize("label, expected", [(7, 1), (0, 0), (2, 2)])
def test_sentiment_handles_zero_or_one_training_class(spark, tmp_path, label, expected):
    folder = write_tables(
        tmp_path,
        raw_social_mentions=[make_mention("m1"), make_mention("m2", "")],
        mention_labels=[{"mention_id": "m1", "sentiment_label": label}],
    )
    result = queries.sentiment_classifier(spark, folder)
    assert collect_as_dict(result, "mention_id", "predicted_class") == {
        "m1": expected,
        "m2": expected,
    }


def test_recommendations_are_unseen_complete_and_meet_popularity_baseline(
    spark, folder
):
    seen = defaultdict(set)
    held_out = defaultdict(set)
    recommendations = defaultdict(list)
    for view in sql_definition_rows(folder, "views"):
        if view["series_name"] is not None:
            split = seen if view["viewing_date"] < VIEWS_CUT_OFF else held_out
            split[view["user_id"]].add(view["series_name"])
    viewer_counts = Counter(name for names in seen.values() for name in names)
    popularity_ranking = sorted(
        viewer_counts, key=lambda name: (-viewer_counts[name], name)
    )
    for user_id, *recommendation in rows_of(queries.recommend_series(spark, folder)):
        recommendations[user_id].append(recommendation)

    hits = []
    for user_id, names in seen.items():
        unseen = [name for name in popularity_ranking if name not in names]
        ranks, series, scores = (
            zip(*recommendations[user_id]) if unseen else ((), (), ())
        )
        assert list(ranks) == list(range(1, len(unseen[:5]) + 1))
        assert len(set(series) & set(unseen)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
        if relevant := held_out[user_id].intersection(unseen):
            hits.append(
                (bool(relevant & set(series)), bool(relevant & set(unseen[:5])))
            )
    hit_rate, baseline = np.mean(hits, axis=0)
    assert hit_rate >= baseline
    assert get_last_event_details(spark, "recommend_series") == pytest.approx(
        {
            "evaluated_users": len(hits),
            "hit_rate": hit_rate,
            "baseline_hit_rate": baseline,
        }
    )


def test_future_views_do_not_leak_into_recommender(
    warehouse, views_with_and_without_future
):
    assert_same_rows(
        *(
            recommend.publish_recommendations(warehouse, views, VIEWS_CUT_OFF)
            for views in views_with_and_without_future
        )
    )


def test_churn_model_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    day_offsets = defaultdict(set)
    for view in sql_definition_rows(sample_dir, "views"):
        day_offsets[view["user_id"]].add((view["viewing_date"] - VIEWS_CUT_OFF).days)
    result = rows_of(queries.predict_churn(spark, sample_dir))
    assert [row[:3] for row in result] == sorted(
        (
            user_id,
            -max(day for day in active_days if day < 0),
            active_days.isdisjoint(range(14)),
        )
        for user_id, active_days in day_offsets.items()
        if min(active_days) < 0
    )
    churned, probability = (
        np.array([row[index] for row in result]) for index in (2, 3)
    )
    auc = (
        np.sign(probability[churned][:, None] - probability[~churned]).mean() + 1
    ) / 2
    assert auc >= 0.75
    assert abs(probability.mean() - churned.mean()) <= 0.15
    assert get_last_event_details(spark, "predict_churn")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


def test_future_views_do_not_leak_into_churn_model(
    warehouse, views_with_and_without_future
):
    with_future, without_future = (
        collect_as_dict(
            churn.predict_churn(views, VIEWS_CUT_OFF, warehouse.run_log("churn")),
            "user_id",
            "churn_probability",
        )
        for views in views_with_and_without_future
    )
    assert with_future == pytest.approx(without_future)


def test_segments_are_compact_and_profiles_are_stored(spark, folder):
    seconds = defaultdict(lambda: np.zeros(len(GENRES)))
    for view in sql_definition_rows(folder, "views"):
        if view["genre"] in GENRES and view["watch_duration_seconds"]:
            seconds[view["user_id"]][GENRES.index(view["genre"])] += view[
                "watch_duration_seconds"
            ]
    users, shares, labels = map(
        np.array, zip(*rows_of(queries.audience_segments(spark, folder)))
    )
    assert list(users) == sorted(seconds)
    assert np.allclose(
        shares, [seconds[user_id] / seconds[user_id].sum() for user_id in users]
    )

    centroids = np.array(
        [shares[labels == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    total_sum_of_squares = ((shares - shares.mean(axis=0)) ** 2).sum()
    assert ((shares - centroids[labels]) ** 2).sum() <= total_sum_of_squares / 2
    _, sizes, stored_centroids = zip(
        *rows_of(get_session_warehouse(spark).table("ml", "segment_profiles").read())
    )
    assert list(sizes) == list(np.bincount(labels)) and np.allclose(
        stored_centroids, centroids
    )


def test_viewers_with_identical_genre_shares_get_same_segment(spark):
    genre_shares = spark.range(9).selectExpr(
        "id AS user_id", "array(1D, 0D) AS genre_shares"
    )
    assert set(rows_of(segments.assign_segments(genre_shares), "segment")) == {(0,)}


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    hours = Counter()
    for view in sql_definition_rows(sample_dir, "views"):
        hours[view["genre"], view["viewing_date"]] += (
            view["watch_duration_seconds"] / 3600
        )
    result = rows_of(queries.forecast_genre_hours(spark, sample_dir))
    assert len(result) == 98
    for genre, day, actual, baseline, _ in result:
        baseline_day = VIEWS_CUT_OFF + timedelta((day - VIEWS_CUT_OFF).days % 7 - 7)
        assert (actual, baseline) == pytest.approx(
            (hours[genre, day], hours[genre, baseline_day])
        )
    baseline_error, error = (
        sum(abs(row[index] - row[2]) for row in result) for index in (3, 4)
    )
    assert error < baseline_error
    assert get_last_event_details(spark, "forecast_genre_hours") == pytest.approx(
        {"forecast_error": error, "baseline_error": baseline_error}
    )


def test_forecast_fits_trend_and_seasonality_and_ignores_outliers_and_future_data(
    spark, warehouse
):
    def simulate_hours(day):
        return (200 + day) * (2 if day % 7 == 0 else 1)

    rows = [
        ("Action", VIEWS_CUT_OFF + timedelta(day), simulate_hours(day) * 3600)
        for day in range(-70, 0)
    ]
    rows += [("Action", date(2020, 1, 1), 60), ("Comédie", VIEWS_CUT_OFF, 10**9)]
    views = spark.createDataFrame(
        rows, "genre string, viewing_date date, watch_duration_seconds long"
    )
    result = forecast.forecast_genre_hours(
        views, VIEWS_CUT_OFF, warehouse.run_log("forecast")
    )
    for genre, day, predicted in rows_of(
        result, "genre", "forecast_date", "forecast_hours"
    ):
        expected = (
            simulate_hours((day - VIEWS_CUT_OFF).days) if genre == "Action" else 0
        )
        assert predicted == pytest.approx(expected, rel=0.05)


def test_topics_separate_two_subjects_and_ignore_series_names(spark, tmp_path):
    # Synthetic mentions: all mentions of a series share a single subject.
    subjects = {
        "Renard": "musique chansons refrain",
        "Baleine": "dessins couleurs décors",
    }
    subjects |= {
        "Hibou": subjects["Renard"],
        "Loutre": subjects["Baleine"],
        "Taupe": "<br>",
    }
    folder = write_tables(
        tmp_path,
        raw_contents=[make_episode(name, series_name=name) for name in subjects],
        raw_social_mentions=[
            make_mention(f"{name}{number}", f"{name} : les {terms}", content_id=name)
            for name, terms in subjects.items()
            for number in range(30)
        ],
        stop_words=[{"stop_word": "les"}],
    )
    models = open_models(spark, folder)
    stop_words = Dataset(spark, folder).table("stop_words")
    result = topics.compute_series_topics(
        models.base_social_media, models.base_contents, stop_words, 2
    )
    *topic_rows, no_topic_row = rows_of(
        result, "series_name", "topic_terms", "mentions", "share", "lift"
    )
    assert no_topic_row == ("Taupe", None, 30, 1.0, 5.0)
    assert [
        (name, set(terms[:3]), *metrics) for name, terms, *metrics in topic_rows
    ] == [
        (name, set(subjects[name].split()), 30, 1.0, 2.5)
        for name in ("Baleine", "Hibou", "Loutre", "Renard")
    ]


def test_topics_count_every_mention_of_each_series(spark, messy_dir):
    result = (
        queries.mention_topics(spark, messy_dir).groupBy("series_name").sum("mentions")
    )
    series = {
        row["content_id"]: row["series_name"]
        for row in sql_definition_rows(messy_dir, "base_contents")
    }
    expected = Counter(
        series.get(row["content_id"])
        for row in sql_definition_rows(messy_dir, "base_social_media")
    )
    del expected[None]
    assert collect_as_dict(result, "series_name", "sum(mentions)") == expected


def test_synthetic_topics_are_recovered_from_large_corpus_and_vocabulary(spark):
    # Synthetic mentions: three series with disjoint 4,000-word vocabularies and skewed frequencies.
    rank_expr = "if(slot = 0, id div 3 % 4000, int(pow(4000, pmod(hash(id, slot), 1000) / 1000)))"
    word_expr = (
        f"translate('mot' || id % 3 || 'x' || {rank_expr}, '0123456789', 'abcdefghij')"
    )
    mentions = spark.range(42_000).selectExpr(
        "string(id) AS mention_id",
        "string(id % 3) AS content_id",
        f"array_join(transform(sequence(0, 5), slot -> {word_expr}), ' ') AS mention_text",
    )
    contents = spark.range(3).selectExpr(
        "string(id) AS content_id", "string(id) AS series_name"
    )
    stop_words = spark.range(0).selectExpr("'' AS stop_word")
    topic_rows = rows_of(
        topics.compute_series_topics(mentions, contents, stop_words, 3),
        "topic_rank",
        "topic",
        "mentions",
    )
    assert sum(count for *_, count in topic_rows) == 42_000 and None not in {
        topic for _, topic, _ in topic_rows
    }
    assert [(topic, count > 13_300) for _, topic, count in topic_rows[:3]] == [
        (0, True),
        (1, True),
        (2, True),
    ]


@pytest.mark.parametrize(
    "starts", [["2025-11-10"], ["2025-10-01"], ["2025-10-01", "2025-11-10"]]
)
def test_churn_handles_zero_or_one_training_class(spark, tmp_path, starts):
    logs = [session(day, f"{day} 10:00") for day in starts]
    tables = {
        "raw_users": [make_user("u1")],
        "raw_contents": [make_episode("e1")],
        "raw_viewing_logs": logs,
    }
    (viewer,) = queries.predict_churn(spark, write_tables(tmp_path, **tables)).collect()
    assert 0 <= viewer.churn_probability <= 1
