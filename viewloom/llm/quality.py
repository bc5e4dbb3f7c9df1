"""Document quality scoring, trained only on trusted documents and the unlabelled corpus."""

import math
import operator
import string
import zlib
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from viewloom.llm import pu_learning
from viewloom.llm.frames import to_utf8_bytes
from viewloom.llm.labelled import labelled_texts
from viewloom.llm.pu_learning import LinearModel
from viewloom.llm.tasks import make_arrow_udf, repartition_if_small
from viewloom.storage.files import Location

MAX_TRUSTED_DOCS = 50_000

CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "!?",
    ".,;:",
    "#*$%&@^~+=_",
    "|<>{}[]\\/",
    "\n",
)
FEATURE_COUNT = len(CHARACTER_CLASSES) + 7

# Added to the denominators so that a few characters cannot dominate a short text's features.
_SMOOTHING_BYTES = 60
_SMOOTHING_WORDS = 10
_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in CHARACTER_CLASSES
    ],
    int,
)
_NON_LETTER_BYTES = (string.punctuation + string.digits).encode()


def train_quality(
    docs: DataFrame, trusted_ids: DataFrame, max_trusted_docs: int = MAX_TRUSTED_DOCS
) -> LinearModel:
    """Train a quality classifier with documents whose ``doc_id`` is in ``trusted_ids`` as positives.

    Up to ``max_trusted_docs`` of those ids are used. All of ``docs`` form the unlabelled set, which
    is also used to estimate the fraction of good documents. With no trusted documents, the model
    predicts 0.5 for every text.
    """
    trusted = labelled_texts(
        docs, trusted_ids.selectExpr("doc_id", "1 AS label"), max_trusted_docs
    )
    features = make_arrow_udf(quality_features, "array<double>")(
        to_utf8_bytes("text")
    ).alias("features")
    unlabelled = repartition_if_small(docs.select("text")).select(features)
    return pu_learning.fit(trusted.select(features), unlabelled, FEATURE_COUNT)


def score_quality(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 to every row, overwriting any existing column of that name.

    The score depends only on the full text, so identical texts get the same score. Null text is
    treated as empty.
    """
    features = make_arrow_udf(quality_features, "array<double>")(to_utf8_bytes("text"))
    return repartition_if_small(docs).withColumn("score", model.probability(features))


def save_quality_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Save a model to a new JSON file."""
    Location(spark, path).write_json(asdict(model))


def load_quality_model(spark: SparkSession, path: str) -> LinearModel:
    """Load a model saved by ``save_quality_model``."""
    model_data = Location(spark, path).read_json()
    return LinearModel(tuple(model_data["weights"]), model_data["prior"])


def quality_features(text: bytes) -> list[float]:
    """Extract language-independent surface features, each ranging from about 0 to 1."""
    words = text.lower().split()
    lines = text.splitlines()
    byte_count = len(text) + _SMOOTHING_BYTES
    word_count = len(words) + _SMOOTHING_WORDS
    class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    non_alpha_words = len(words) - len(text.translate(None, _NON_LETTER_BYTES).split())
    return [
        *np.tanh(4 * class_counts / byte_count).tolist(),
        non_alpha_words / word_count,
        sum(map(operator.eq, words, words[1:])) / word_count,
        (len(words) - len(set(words))) / word_count,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / byte_count,
        max(0, len(text) - len(zlib.compress(text, 1))) / byte_count,
        math.tanh(byte_count / word_count / 12),
        math.tanh(math.log1p(len(words)) / 10),
    ]
