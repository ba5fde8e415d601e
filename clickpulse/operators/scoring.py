"""Churn risk: learned probability that a user active in a month is absent the next month.

Training rows are (user, month) pairs whose next month is fully observed;
the label is 'no clean event in the next calendar month'. Features are
per-(user, month) aggregates computed with partial aggregation, plus tenure
and the user's profile tier. The model is MLlib logistic regression, trained
with distributed L-BFGS (treeAggregate), so neither the features nor the
model fitting pass through the driver.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import month_offset, month_start
from clickpulse.sources import stored

FEATURES = [
    "events",
    "active_days",
    "feature_uses",
    "distinct_features",
    "logins",
    "passed_2fa",
    "failed_2fa",
    "tenure_months",
    "active_prev_month",
    "months_active_so_far",
    "is_pro",
    "is_enterprise",
    "in_profiles",
    "idle_days_at_month_end",
    "first_active_day",
    "prev_month_events",
]


def user_month_features(ev: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """One row per active (user, month) with activity features and the next-month label."""
    m = month_start("event_time")
    per = ev.groupBy("user_id", m.alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        # One bit for each day of the month; a distinct count would shuffle all events by day as well.
        F.expr("bit_count(bit_or(shiftleft(1L, dayofmonth(event_time))))").alias("active_days"),
        F.count_if(F.col("event_type") == "feature_use").alias("feature_uses"),
        F.size(F.collect_set("feature_name")).alias("distinct_features"),
        F.count_if(F.col("event_type") == "login").alias("logins"),
        F.count_if(F.col("event_type") == "login_2fa_challenge").alias("passed_2fa"),
        F.count_if(F.col("event_type") == "login_2fa_failed").alias("failed_2fa"),
        F.max(F.when(F.col("plan_tier").isNotNull(), F.struct("event_time", "plan_tier"))).alias("tier_last"),
        F.max(F.to_date("event_time")).alias("last_day"),
        F.min(F.to_date("event_time")).alias("first_day"),
    )
    w = Window.partitionBy("user_id").orderBy("month")
    per = (
        per.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .withColumn("prev", F.lag("month").over(w))
        .withColumn("next", F.lead("month").over(w))
        .withColumn("months_active_so_far", F.row_number().over(w))
        .withColumn("prev_events", F.lag("events").over(w))
    )
    out = per.select(
        "user_id",
        "month",
        *[F.col(c).cast("double") for c in FEATURES[:7]],
        month_offset("cohort", "month").cast("double").alias("tenure_months"),
        (F.col("prev") == F.add_months("month", -1)).cast("double").alias("active_prev_month"),
        F.col("months_active_so_far").cast("double"),
        (F.col("tier_last.plan_tier") == "pro").cast("double").alias("is_pro"),
        (F.col("tier_last.plan_tier") == "enterprise").cast("double").alias("is_enterprise"),
        F.datediff(F.last_day("month"), "last_day").cast("double").alias("idle_days_at_month_end"),
        F.dayofmonth("first_day").cast("double").alias("first_active_day"),
        F.when(F.col("prev") == F.add_months("month", -1), F.col("prev_events")).otherwise(0).cast("double").alias(
            "prev_month_events"
        ),
        F.coalesce(F.col("next") != F.add_months("month", 1), F.lit(True)).cast("double").alias("label"),
    ).na.fill(0.0, ["active_prev_month", "is_pro", "is_enterprise", "prev_month_events"])
    if profiles is not None:
        known = profiles.select("user_id").distinct().withColumn("in_profiles", F.lit(1.0))
        out = out.join(known, "user_id", "left").na.fill(0.0, ["in_profiles"])
    else:
        out = out.withColumn("in_profiles", F.lit(0.0))
    return out


def latest_complete_month(ev: DataFrame):
    """Scalar column: the month of the latest event if that day closes its month, else the month before."""
    last = ev.select(F.max(F.to_date("event_time"))).scalar()
    return F.when(last == F.last_day(last), F.trunc(last, "month")).otherwise(F.add_months(F.trunc(last, "month"), -1))


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[assembler, lr])


def fit_churn_model(train: DataFrame) -> PipelineModel:
    return _pipeline().fit(train)


def churn_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("churn_probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def churn_risk_scores(ev: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Users active in the latest complete month, with learned churn probability and rank.

    Features are stored, so that events are read once for the month, training and scores.
    """
    feats = stored(user_month_features(ev, profiles), "churn-features")
    last_day = F.date_sub(F.last_day("month"), F.col("idle_days_at_month_end").cast("int"))
    score_month = latest_complete_month(feats.select(last_day.alias("event_time")))
    train = feats.where(F.col("month") < score_month)
    model = fit_churn_model(train)
    target = feats.where(F.col("month") == score_month)
    scored = churn_probability(model, target)
    band = (
        F.when(F.col("churn_probability") >= 0.6, F.lit("high"))
        .when(F.col("churn_probability") >= 0.3, F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    return scored.select(
        "user_id",
        F.col("month").alias("score_month"),
        "events",
        "failed_2fa",
        F.round("churn_probability", 6).alias("churn_probability"),
        band.alias("risk_band"),
    )


def holdout_auc(ev: DataFrame, profiles: DataFrame | None = None) -> float:
    """Area under ROC on the last month with observed labels, training on the months before it."""
    feats = user_month_features(ev, profiles)
    score_month = latest_complete_month(ev)
    test_month = F.add_months(score_month, -1)
    model = fit_churn_model(feats.where(F.col("month") < test_month))
    scored = model.transform(feats.where(F.col("month") == test_month))
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
