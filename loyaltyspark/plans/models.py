"""Predictive models over members: churn, lifetime value and behavioural segments.

Features are one row per member: profile fields plus activity totals summed per
member (a partial aggregation, so pooled accounts cost one row per task).
Training and scoring are Spark ML pipelines. Members are split into training
and held-out sets by a hash of their key, so a split is stable across runs
and partitionings.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("loyalty_card", "education", "gender", "marital_status", "enrollment_type")
ACTIVITY_FEATURES = (
    "months_reported", "flying_months", "total_flights", "total_distance", "points_earned", "points_redeemed",
)
HOLDOUT_BUCKETS = 5
#: Months at the end of the activity in which cancellations are predicted.
CHURN_MONTHS = 6


def churn_features(members: DataFrame, activity: DataFrame, months: int = CHURN_MONTHS) -> DataFrame:
    """Features for predicting who cancels within the last ``months`` of activity.

    Only activity before that period counts, so that nothing gives the answer
    away. ``churned`` says whether a member cancelled in or after the period,
    and ``at_risk`` whether they had enrolled and not yet cancelled when it
    began. Only members at risk are trained on; every member gets a row.
    """
    start = activity.agg(F.add_months(F.max("activity_date"), 1 - months)).first()[0]
    begins = F.lit(start) if start is not None else F.current_date()
    cancelled, enrolled = F.col("cancellation_date"), F.col("enrollment_date")
    labels = members.select(
        "loyalty_number",
        F.coalesce(cancelled >= begins, F.lit(False)).alias("churned"),
        ((enrolled < begins) & (cancelled.isNull() | (cancelled >= begins))).alias("at_risk"),
    )
    features = member_features(members, activity.where(F.col("activity_date") < begins), start).drop("churned")
    return features.join(labels, "loyalty_number").withColumn("in_training", F.col("in_training") & F.col("at_risk"))


def member_features(members: DataFrame, activity: DataFrame, as_of: date | None = None) -> DataFrame:
    """One row per member: profile, activity totals, and tenure in months at
    ``as_of`` (the last month of activity unless given)."""
    per = activity.groupBy("loyalty_number").agg(
        F.count(F.lit(1)).alias("months_reported"),
        F.count_if(F.col("total_flights") > 0).alias("flying_months"),
        F.sum("total_flights").alias("total_flights"),
        F.sum("distance").alias("total_distance"),
        F.sum("points_accumulated").alias("points_earned"),
        F.sum("points_redeemed").alias("points_redeemed"),
    )
    horizon = as_of or activity.agg(F.max("activity_date")).first()[0]
    base = members.select(
        "loyalty_number", "salary", "clv", "enrollment_date", "cancellation_date",
        *[F.lower(F.col(c)).alias(c) for c in CATEGORICAL],
    )
    out = base.join(per, "loyalty_number", "left")
    as_of = F.lit(horizon) if horizon is not None else F.current_date()
    tenure = F.months_between(as_of, F.col("enrollment_date"))
    return out.select(
        "loyalty_number", *CATEGORICAL,
        F.col("salary").cast("double").alias("salary"),
        F.col("clv").cast("double").alias("clv"),
        tenure.cast("double").alias("tenure_months"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ACTIVITY_FEATURES],
        F.col("cancellation_date").isNotNull().alias("churned"),
        ((F.abs(F.xxhash64("loyalty_number")) % HOLDOUT_BUCKETS) != 0).alias("in_training"),
    )


def _encoders(numeric: list[str]):
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                                outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(Imputer(inputCols=numeric, outputCols=[f"{c}_f" for c in numeric], strategy="median"))
    stages.append(VectorAssembler(inputCols=[f"{c}_f" for c in numeric] + [f"{c}_vec" for c in CATEGORICAL],
                                  outputCol="raw_features"))
    stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=False))
    return stages


def churn_model(features: DataFrame) -> tuple[DataFrame, float]:
    """Logistic regression of cancellation on :func:`churn_features`; returns every
    member's score and the area under the ROC curve for held-out members at risk."""
    numeric = ["salary", "clv", "tenure_months", *ACTIVITY_FEATURES]
    data = features.withColumn("label", F.col("churned").cast("double"))
    model = Pipeline(stages=_encoders(numeric) + [
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    ]).fit(data.where("in_training"))
    scored = model.transform(data)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        scored.where(F.col("at_risk") & ~F.col("in_training"))
    )
    out = scored.select(
        "loyalty_number", "churned", "at_risk",
        vector_to_array("probability").getItem(1).alias("churn_probability"),
        (F.col("prediction") == 1.0).alias("predicted_churn"),
        "in_training",
    )
    return out, auc


def clv_model(features: DataFrame) -> tuple[DataFrame, float]:
    """Linear regression of lifetime value on profile and activity; returns every
    member's prediction and the held-out RMSE (members with a known value)."""
    numeric = ["salary", "tenure_months", *ACTIVITY_FEATURES]
    known = features.where(F.col("clv").isNotNull())
    model = Pipeline(stages=_encoders(numeric) + [
        LinearRegression(featuresCol="features", labelCol="clv", regParam=0.1, maxIter=50)
    ]).fit(known.where("in_training"))
    scored = model.transform(features)
    rmse = RegressionEvaluator(labelCol="clv", predictionCol="prediction", metricName="rmse").evaluate(
        scored.where(F.col("clv").isNotNull() & ~F.col("in_training"))
    )
    out = scored.select("loyalty_number", "clv", F.col("prediction").alias("predicted_clv"), "in_training")
    return out, rmse


def member_segments(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments on standardised salary, value and flight activity."""
    numeric = ["salary", "clv", "total_flights", "total_distance", "points_earned", "flying_months"]
    stages = [
        Imputer(inputCols=numeric, outputCols=[f"{c}_f" for c in numeric], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_f" for c in numeric], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=30),
    ]
    model = Pipeline(stages=stages).fit(features)
    return model.transform(features).select(
        "loyalty_number", F.col("segment").cast("int"), "salary", "clv", "total_flights", "total_distance"
    )
