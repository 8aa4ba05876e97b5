"""Forecast which own-brand products will be short tomorrow.

Each (product group, management class, item) gets one row per day of the
mart history with features known that evening: short today, the shortage
rate of the last seven observed days, stock coverage of the buffer and its
change since the previous day, and the buyers' list flag. The label is
whether the next calendar day is short. A logistic regression (Spark ML,
trained on the executors) learns from the earlier days; the last days are
held out to measure accuracy, and the latest day is scored for tomorrow.
Training reads the features many times, so they are checkpointed to the
session's checkpoint folder first and the mart is computed once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defecta.session import checkpoint_root

KEY = ["group_code", "management", "item_code"]
FEATURES = ["short_today", "short_rate_7d", "coverage", "coverage_change", "listed_today"]


def daily_features(m: DataFrame) -> DataFrame:
    """One row per product key and day with the evening's features and tomorrow's label."""
    day = m.groupBy("ddate", *KEY).agg(
        F.max(F.when(F.col("is_shortage") == 1, 1).otherwise(0)).alias("short"),
        F.sum("amount").alias("amount"), F.sum("buffer").alias("buffer"),
        F.max(F.when(F.col("listed_shortage") == 1, 1).otherwise(0)).alias("listed"))
    w = Window.partitionBy(*KEY).orderBy("ddate")
    ratio = (F.col("amount") / F.col("buffer")).cast("double")
    coverage = F.signum(ratio) * F.log1p(F.abs(ratio))
    feats = day.select(
        "ddate", *KEY,
        F.col("short").cast("double").alias("short_today"),
        F.avg("short").over(w.rowsBetween(-6, 0)).cast("double").alias("short_rate_7d"),
        coverage.alias("coverage"),
        F.col("listed").cast("double").alias("listed_today"),
        F.lead("ddate").over(w).alias("_next_day"),
        F.lead("short").over(w).alias("_next_short"))
    label = F.when(F.col("_next_day") == F.date_add("ddate", 1), F.col("_next_short").cast("double"))
    return (feats.withColumn("coverage_change",
                             F.coalesce(F.col("coverage") - F.lag("coverage").over(w), F.lit(0.0)))
            .withColumn("label", label)
            .drop("_next_day", "_next_short"))


@dataclass(frozen=True)
class ForecastQuality:
    held_out_rows: int
    accuracy: float
    persistence_accuracy: float
    majority_accuracy: float


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


@dataclass(frozen=True)
class ShortageModel:
    """Fitted weights; scoring is a column expression, so it runs in generated code."""

    intercept: float
    weights: tuple[float, ...]
    threshold: float = 0.5

    def probability(self):
        z = F.lit(self.intercept)
        for name, w in zip(FEATURES, self.weights):
            z = z + F.lit(w) * F.col(name)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))

    def score(self, df: DataFrame) -> DataFrame:
        return (df.withColumn("probability", self.probability())
                .withColumn("prediction", (F.col("probability") >= F.lit(self.threshold)).cast("double")))


def fit(features: DataFrame, train_end: dt.date) -> ShortageModel:
    train = features.where(F.col("label").isNotNull() & (F.col("ddate") < F.lit(train_end)))
    lr = _pipeline().fit(train).stages[-1]
    return ShortageModel(float(lr.intercept), tuple(float(w) for w in lr.coefficients.toArray()))


def evaluate(features: DataFrame, holdout_days: int = 7) -> ForecastQuality:
    """Accuracy on the last ``holdout_days`` labelled days, next to two naive rules."""
    checkpoint_root(features.sparkSession)
    features = features.checkpoint()
    last = features.where(F.col("label").isNotNull()).agg(F.max("ddate")).first()[0]
    cut = last - dt.timedelta(days=holdout_days - 1)
    model = fit(features, cut)
    test = model.score(features.where(F.col("label").isNotNull() & (F.col("ddate") >= F.lit(cut))))
    stats = test.agg(
        F.count("*").alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg((F.col("short_today") == F.col("label")).cast("double")).alias("persist"),
        F.avg("label").alias("rate")).first()
    return ForecastQuality(stats["n"], stats["acc"], stats["persist"], max(stats["rate"], 1 - stats["rate"]))


def shortage_forecast(m: DataFrame) -> DataFrame:
    """Tomorrow's shortage probability for every product key seen on the latest day.

    The model is fitted on all labelled days; ``evaluate`` reports the
    accuracy of one that has not seen the last of them.
    """
    checkpoint_root(m.sparkSession)
    features = daily_features(m).checkpoint()
    last = features.agg(F.max("ddate")).first()[0]
    if last is None:
        return m.sparkSession.createDataFrame(
            [], "forecast_date date, group_code bigint, management string, item_code string, "
                "short_today int, probability double, predicted_short int")
    model = fit(features, last)
    scored = model.score(features.where(F.col("ddate") == F.lit(last)))
    return scored.select(
        F.date_add("ddate", 1).alias("forecast_date"), *KEY,
        F.col("short_today").cast("int").alias("short_today"),
        F.col("probability"),
        F.col("prediction").cast("int").alias("predicted_short"))
