"""Predict which viewers will be inactive for the next two weeks."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, datediff, expr, lit, when

from viewloom.functions.viewing import measures
from viewloom.ml.store import save_and_reload
from viewloom.session import materialise
from viewloom.storage.runs import RunLog

HORIZON_DAYS = 14
DEFAULT_CHURN_PROBABILITY = 0.5

# Aggregates over a viewer's active days. Fixed lookback windows keep the features comparable
# between the training date and the cut-off.
FEATURES = (
    "ln(min(days_ago))",
    f"least(min(days_ago), {2 * HORIZON_DAYS})",
    "log1p(count_if(days_ago <= 7))",
    "log1p(count_if(days_ago <= 14))",
    "log1p(count_if(days_ago <= 56))",
    "log1p(sum(if(days_ago <= 28, views, 0)))",
    "sum(if(days_ago <= 56, completed_views, 0)) / (sum(if(days_ago <= 56, views, 0)) + 1)",
)


def predict_churn(views: DataFrame, cut_off: date, run_log: RunLog) -> DataFrame:
    """Return the churn probability and actual outcome for each viewer active before ``cut_off``.

    The model is trained on features as of one horizon earlier, so its labels are known by the
    cut-off. Later views are used only for evaluation, logged as the area under the ROC curve.
    """
    daily_activity = views.groupBy("user_id", "viewing_date").agg(
        *measures("views", "completed_views")
    )
    daily_activity = materialise(daily_activity)
    training_df = materialise(
        _build_features_and_labels(
            daily_activity, cut_off - timedelta(days=HORIZON_DAYS)
        )
    )
    scoring_df = _build_features_and_labels(daily_activity, cut_off)
    if training_df.isEmpty():
        scored = scoring_df.withColumn(
            "churn_probability", lit(DEFAULT_CHURN_PROBABILITY)
        )
    else:
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_df)
        scored = save_and_reload(model, run_log).transform(scoring_df)
        scored = scored.withColumn(
            "churn_probability", vector_to_array(col("probability"))[1]
        )

    output_columns = ["user_id", "days_since_last_view", "churned", "churn_probability"]
    scored = materialise(scored.select(*output_columns, "label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(
        scored
    )
    run_log.finish(True, area_under_roc=auc)
    return scored.select(*output_columns)


def _build_features_and_labels(
    daily_activity: DataFrame, as_of_date: date
) -> DataFrame:
    """Build features and a churn label for each viewer active before ``as_of_date``.

    Features use earlier activity only. The label covers the horizon starting on that date.
    """
    days_ago = datediff(lit(as_of_date), "viewing_date")
    features = expr(f"CAST(array({', '.join(FEATURES)}) AS array<double>)")
    return (
        daily_activity.withColumn("days_ago", when(days_ago > 0, days_ago))
        .groupBy("user_id")
        .agg(
            expr("bigint(min(days_ago)) AS days_since_last_view"),
            (~bool_or(days_ago.between(1 - HORIZON_DAYS, 0))).alias("churned"),
            features.alias("features"),
        )
        .filter("days_since_last_view IS NOT NULL")
        .withColumn("features", array_to_vector(col("features")))
        .withColumn("label", col("churned").cast("double"))
    )
