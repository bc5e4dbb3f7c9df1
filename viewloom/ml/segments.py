"""Cluster viewers into segments by genre preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, when

from viewloom.session import run_in_parallel, materialise
from viewloom.sources.feeds import GENRES

NUM_SEGMENTS = 6
# K-means can converge to a poor local optimum, so it is run with several seeds.
SEEDS = (1, 2, 3)


def genre_shares(views: DataFrame) -> DataFrame:
    """Compute each viewer's watch time shares across the standard ``GENRES``, in that order."""
    seconds = col("watch_duration_seconds").cast("double")
    shares = [
        F.sum(when(col("genre") == genre, seconds).otherwise(0)) / F.sum(seconds)
        for genre in GENRES
    ]
    valid_views = views.filter(col("genre").isin(*GENRES) & (seconds > 0))
    return valid_views.groupBy("user_id").agg(array(*shares).alias("genre_shares"))


def assign_segments(
    preferences: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each viewer a ``segment`` using the lowest-cost model from several k-means runs."""
    features_df = materialise(
        preferences.withColumn("features", array_to_vector(col("genre_shares")))
    )
    if features_df.isEmpty():
        return features_df.select(*preferences.columns, expr("0L AS segment"))

    def fit_kmeans(seed: int):
        return KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3).fit(features_df)

    models = run_in_parallel(preferences.sparkSession, fit_kmeans, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(
        *preferences.columns, expr("bigint(prediction) AS segment")
    )


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return each segment's ``size`` and ``centre`` (the mean of its viewers' genre shares)."""
    centroid = array(*(avg(col("genre_shares")[index]) for index in range(len(GENRES))))
    return assignments.groupBy("segment").agg(
        count("*").alias("size"), centroid.alias("centre")
    )
