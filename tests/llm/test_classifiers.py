"""Quality and toxicity scores. The insults and the junk are made up for the tests."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_as_dict, rows_of
from viewloom.llm import pu_learning, quality, queries, toxicity
from viewloom.llm.toxic_features import FEATURES, toxic_features
from viewloom.llm.words import WordList

LABELS_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_found", "most_false"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.97, 0.06),
        (queries.toxicity_scores, "toxic", 3, 1, 0.8, 0.03),
    ],
)
def test_holdout_recall_and_false_positive_rate_meet_thresholds(
    spark,
    sample_dir,
    sample_documents,
    sample_labels,
    query,
    label,
    folds,
    fold,
    least_found,
    most_false,
):
    rows = rows_of(query(spark, sample_dir))
    predictions = {0: [], 1: []}
    assert [row[0] for row in rows] == [doc["doc_id"] for doc in sample_documents]
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
        if held_out and doc_id in sample_labels:
            predictions[sample_labels[doc_id][label]].append(predicted)
    assert (
        np.mean(predictions[1]) >= least_found and np.mean(predictions[0]) <= most_false
    )


@pytest.mark.parametrize(
    ("query", "module", "trainer", "folds", "fold"),
    [
        (queries.quality_scores, quality, "train_quality", 4, 2),
        (queries.toxicity_scores, toxicity, "train_toxicity", 3, 1),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, sample_dir, monkeypatch, query, module, trainer, folds, fold
):
    def raise_with_training_folds(_, labels):
        raise LookupError(
            {zlib.crc32(str(row.doc_id).encode()) % folds for row in labels.collect()}
        )

    monkeypatch.setattr(module, trainer, raise_with_training_folds)
    with pytest.raises(LookupError) as exc_info:
        query(spark, sample_dir)
    assert exc_info.value.args[0] == set(range(folds)) - {fold}


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_pu_learning_recovers_prior_and_classes(spark, prior):
    rng = np.random.default_rng(0)

    def generate_samples(is_positive):
        centres = np.where(is_positive[:, None], [0.2, 0.5], [0.8, 0.5])
        features = centres + rng.normal(0, 0.08, centres.shape)
        return spark.createDataFrame(
            pa.table({"truth": is_positive, "features": list(features)})
        )

    unlabelled = generate_samples(rng.random(6000) < prior)
    model = pu_learning.fit(generate_samples(np.ones(2000, bool)), unlabelled, 2)
    is_correct = (model.probability(col("features")) >= 0.5) == col("truth")
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert unlabelled.filter(is_correct).count() > 0.98 * 6000


def test_toxic_features_detect_obfuscated_terms():
    lexicon = WordList(["idiot*", "loser"])
    values = toxic_features(
        b"You big IDIOTS! l0s3r, i.d.i.o.t looooser closer", lexicon
    )
    features = dict(zip(FEATURES, values, strict=True))
    assert (features["lexicon_hits"], features["obfuscated_hits"]) == (4, 3)
    assert features["second_person_proximity"] == 0.5
    assert features["capital_rate"] == 7 / 48
    assert not any(toxic_features(b"", lexicon))


def test_toxicity_model_learns_new_stems_and_round_trips(spark, tmp_path):
    def make_text(n):
        insults = (
            f" zorg{generate_text(n, 1).lower()} zorg{generate_text(-n, 1).lower()} "
            * (n % 5 == 0)
        )
        return generate_text(n, 30) + insults + generate_text(-n - 1, 30)

    docs = documents(spark, [make_text(n) for n in range(600)])
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA
    )
    toxicity.train_toxicity(docs, labels, known_terms=()).save(spark, str(tmp_path))
    model = toxicity.ToxicityModel.load(spark, str(tmp_path))
    assert model.terms == {"zorg*"}
    assert rows_of(toxicity.drop_toxic(docs, model), "doc_id") == [
        (n,) for n in range(600) if n % 5
    ]


def assert_scores_edge_case_rows(scored):
    scored = scored.toArrow()
    assert_extra_columns_preserved(scored, replaced=["score"])
    scores = collect_as_dict(scored, "doc_id", "score")
    assert scored.num_rows == len(edge_case_rows()) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (scores[1], scores[3]) == (scores[2], scores[4])


def test_toxicity_model_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = spark.createDataFrame(
        [(1, 1), (1, 0), (3, 0), (6, None), (7, 0), (None, 1), (5, 7)], LABELS_SCHEMA
    )
    assert_scores_edge_case_rows(
        toxicity.score_toxicity(odd_docs, toxicity.train_toxicity(odd_docs, labels))
    )


def test_quality_model_handles_edge_case_rows_and_round_trips(
    spark, odd_docs, tmp_path
):
    trusted_ids = spark.createDataFrame(
        [(1,), (1,), (3,), (6,), (None,), (99,)], "doc_id long"
    )
    quality.save_quality_model(
        spark,
        quality.train_quality(odd_docs, trusted_ids),
        str(tmp_path / "model.json"),
    )
    model = quality.load_quality_model(spark, str(tmp_path / "model.json"))
    assert_scores_edge_case_rows(quality.score_quality(odd_docs, model))


def test_empty_training_set_gives_neutral_scores(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    toxicity_df = toxicity.score_toxicity(
        odd_docs, toxicity.train_toxicity(no_docs, labels)
    )
    quality_df = quality.score_quality(odd_docs, quality.train_quality(no_docs, labels))
    assert (set(rows_of(toxicity_df, "score")), set(rows_of(quality_df, "score"))) == (
        {(0,)},
        {(0.5,)},
    )
