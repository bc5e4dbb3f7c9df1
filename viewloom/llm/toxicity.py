"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from viewloom.llm.frames import (
    unique_column_name,
    stored,
    materialise_with_count,
    to_utf8_bytes,
)
from viewloom.llm.labelled import labelled_texts
from viewloom.llm.lexicon import GENERAL_INSULTS, learn_terms
from viewloom.llm.tasks import make_arrow_udf, repartition_if_small
from viewloom.llm.toxic_features import toxic_features
from viewloom.llm.words import WordList
from viewloom.session import create_literal_df
from viewloom.storage.files import Location

MAX_LABELLED_ROWS = 20_000
NUM_FOLDS = 4
NUM_TREES = 15
TREE_DEPTH = 3
ROWS_PER_TASK = 5_000
TOXICITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon ``terms`` and the calibrated classifier ``stages`` (None without labelled data)."""

    terms: frozenset[str]
    stages: PipelineModel | None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new folder."""
        folder = Location(spark, path)
        if self.stages:
            self.stages.save((folder / "stages").uri)
        (folder / "lexicon.json").write_json({"terms": sorted(self.terms)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        folder = Location(spark, path)
        terms = (folder / "lexicon.json").read_json()["terms"]
        stages_path = folder / "stages"
        return cls(
            frozenset(terms),
            PipelineModel.load(stages_path.uri) if stages_path.exists() else None,
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    known_terms: Iterable[str] = GENERAL_INSULTS,
) -> ToxicityModel:
    """Train on up to ``max_labelled_rows`` documents listed in ``labels`` (``doc_id``, ``label``).

    The lexicon combines ``known_terms`` with terms learned from the labels. Training features use
    out-of-fold lexicons to match how unseen texts are scored. One fold is held out from the
    classifier for calibration. Identical texts are deduplicated.
    """
    texts = labelled_texts(docs, labels, max_labelled_rows)
    texts = texts.groupBy("text").agg(F.max("label").alias("label"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    texts, num_texts = materialise_with_count(
        texts.withColumn("fold", pmod("text_hash", lit(NUM_FOLDS)))
    )
    if not num_texts:
        return ToxicityModel(frozenset(known_terms), None)

    *out_of_fold_terms, terms = (
        learned.union(known_terms) for learned in learn_terms(texts, NUM_FOLDS)
    )
    lexicons = [WordList(fold_terms) for fold_terms in out_of_fold_terms]
    features_udf = make_arrow_udf(
        lambda text, fold: toxic_features(text, lexicons[fold]), "array<double>"
    )
    features_df = stored(
        texts.withColumn("features", features_udf("text", "fold")).drop("text")
    )
    num_tasks = math.ceil(num_texts / ROWS_PER_TASK)
    features_df = features_df.repartitionById(
        num_tasks, F.hash("text_hash")
    ).sortWithinPartitions("text_hash")
    features_df = features_df.withColumn("features", array_to_vector("features"))

    gbt = GBTClassifier(
        maxIter=NUM_TREES,
        maxDepth=TREE_DEPTH,
        stepSize=0.2,
        minInstancesPerNode=5,
        seed=0,
    )
    gbt_model = gbt.fit(
        features_df
        if features_df.filter("fold > 0").isEmpty()
        else features_df.filter("fold > 0")
    )
    # Anchor at 0 and 1 so calibration spans the full range even with a small or single-class fold.
    anchors_df = create_literal_df(
        docs.sparkSession, [(0, [1, 0]), (1, [0, 1])], "label int, p array<double>"
    )
    calibration_df = gbt_model.transform(features_df.filter("fold = 0")).select(
        "label", "probability"
    )
    calibration_df = calibration_df.union(
        anchors_df.select("label", array_to_vector("p"))
    )
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return ToxicityModel(
        frozenset(terms), PipelineModel([gbt_model, isotonic.fit(calibration_df)])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add each row's toxicity probability as ``output_col``, replacing the column if it exists.

    The score depends only on the full text, so identical texts get the same score. Null text is
    treated as empty. A model trained without labelled data scores every row as 0.
    """
    if model.stages is None:
        return docs.withColumn(output_col, lit(0.0))
    features_udf = make_arrow_udf(
        partial(toxic_features, lexicon=WordList(model.terms)), "array<double>"
    )
    features = array_to_vector(features_udf(to_utf8_bytes("text")))
    features_df = repartition_if_small(docs).select(
        struct("*").alias("row"), features.alias("features")
    )
    scored_row = col("row").withField(output_col, col("score")).alias("row")
    return model.stages.transform(features_df).select(scored_row).select("row.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    score_col = unique_column_name("score", docs)
    return (
        score_toxicity(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )
