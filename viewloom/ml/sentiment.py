"""Sentiment classifier trained on human-labelled mentions.

The keyword rule misclassifies "supermarché" as positive and "annulé" as negative. A logistic
regression on unigrams and bigrams learns such cases from the labels.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, lower, regexp_extract_all, when

from viewloom.functions.dates import utc_date
from viewloom.functions.sentiment import sentiment_class, sentiment_score
from viewloom.functions.text import compose, strip_html
from viewloom.ml.store import save_and_reload
from viewloom.session import materialise
from viewloom.storage.runs import RunLog

NEUTRAL_CLASS = 1
NUM_HASH_FEATURES = 1 << 14

# Matches words and symbols such as emoji.
_TOKEN_PATTERN = r"\p{L}++|\p{So}"


def classify_mentions(
    mentions: DataFrame, labels: DataFrame, cut_off: date, run_log: RunLog
) -> DataFrame:
    """Train on the labelled mentions published before ``cut_off`` and classify every mention.

    Later labels are held out to log the accuracy of the model and the keyword baseline.
    """
    is_before_cut_off = utc_date("publication_timestamp") < cut_off
    examples = mentions.join(
        labels.filter("sentiment_label IN (0, 1, 2)"), "mention_id", "left"
    )
    examples = materialise(
        examples.select(
            "mention_id",
            "sentiment_label",
            (is_before_cut_off & col("sentiment_label").isNotNull())
            .eqNullSafe(True)
            .alias("is_training"),
            "mention_text",
        )
    )
    training_df = examples.filter("is_training")
    if training_df.isEmpty():
        scored = examples.withColumn("predicted_class", lit(NEUTRAL_CLASS).cast("long"))
    else:
        scored = predict(save_and_reload(train(training_df), run_log), examples)

    is_holdout = expr("sentiment_label IS NOT NULL AND NOT is_training")
    keyword_class = when(is_holdout, sentiment_class(sentiment_score("mention_text")))
    scored = materialise(
        scored.withColumn("keyword_class", keyword_class).drop("mention_text")
    )
    metrics = scored.filter(is_holdout).selectExpr(
        "count(*) AS held_out",
        "avg(double(predicted_class = sentiment_label)) AS accuracy",
        "avg(double(keyword_class = sentiment_label)) AS keyword_accuracy",
    )
    run_log.finish(True, **metrics.first().asDict())
    return scored.drop("keyword_class")


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a classifier that predicts ``sentiment_label`` from ``mention_text``."""
    estimator = LogisticRegression(
        labelCol="sentiment_label",
        probabilityCol="",
        rawPredictionCol="",
        family="multinomial",
        regParam=0.01,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return estimator.fit(
        materialise(_with_features(examples)["features", "sentiment_label"])
    )


def predict(model: LogisticRegressionModel, mentions: DataFrame) -> DataFrame:
    """Add the ``predicted_class`` of each ``mention_text``."""
    predicted_class = col("prediction").cast("long").alias("predicted_class")
    return model.transform(_with_features(mentions)).select(
        *mentions.columns, predicted_class
    )


def _with_features(mentions: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features.

    Feature hashing needs no vocabulary, so the model size does not grow with the data.
    """
    tokens = regexp_extract_all(
        lower(compose(strip_html("mention_text"))), lit(_TOKEN_PATTERN), 0
    )
    bigrams_sql = (
        "transform(tokens, (token, i) -> concat_ws(' ', get(tokens, i - 1), token))"
    )
    ngrams_df = mentions.withColumn("tokens", tokens).withColumn(
        "grams", expr(f"tokens || {bigrams_sql}")
    )
    hashing_tf = HashingTF(numFeatures=NUM_HASH_FEATURES, binary=True, inputCol="grams")
    return hashing_tf.setOutputCol("features").transform(ngrams_df)
