"""A model of bulk-load duration, learned from the loader's attempt log.

Load time grows with file size and with the number of loads running at once.
The model is a linear regression on the log scale,

    log(seconds) = a + b * log(file_bytes) + c * log(concurrency),

fitted with Spark ML on successful attempts. The log scale keeps the rare
multi-minute outliers from dominating, and makes the prediction a power law
that stays positive. Attempts are split into training and held-out sets by a
hash of their label, so the split is repeatable and needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from ticklake.operators.loads import attempt_outcomes
from ticklake.operators.runlog import wall_seconds

FEATURES = ["_log_bytes", "_log_concurrency"]


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("_log_bytes", F.log(F.col("file_bytes").cast("double") + F.lit(1.0))) \
        .withColumn("_log_concurrency", F.log(F.greatest(F.col("concurrency").cast("double"), F.lit(1.0))))


def training_attempts(attempts: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Successful attempts with features, log duration and a ``held_out`` flag."""
    o = attempt_outcomes(attempts, with_status=True).where(F.col("ok") & (F.col("seconds") > F.lit(0.0)))
    held = F.pmod(F.xxhash64("label"), F.lit(100)) < F.lit(holdout_percent)
    return _with_features(o).withColumn("_log_seconds", F.log("seconds")).withColumn("held_out", held)


def fit_load_duration_model(training: DataFrame) -> PipelineModel:
    """Fit the log-log regression on the rows of ``training`` that are not held out."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_log_seconds", predictionCol="_log_pred",
                         solver="normal", regParam=0.0)])
    return pipeline.fit(training.where(~F.col("held_out")))


def predict_load_seconds(model: PipelineModel, planned: DataFrame) -> DataFrame:
    """Add ``predicted_s`` to rows carrying ``file_bytes`` and ``concurrency``."""
    scored = model.transform(_with_features(planned))
    return scored.withColumn("predicted_s", F.exp("_log_pred")).drop("_features", "_log_pred", *FEATURES)


def held_out_error(model: PipelineModel, training: DataFrame) -> float:
    """Root mean squared error of log duration on the held-out attempts."""
    scored = model.transform(training.where(F.col("held_out")))
    return RegressionEvaluator(labelCol="_log_seconds", predictionCol="_log_pred", metricName="rmse").evaluate(scored)


def planned_load_durations(attempts: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Per logged load request: predicted seconds per attempt and for the whole request.

    A request with n day loads at concurrency c runs ceil(n / c) rounds, so
    its predicted wall time is that many attempt durations. The observed wall
    time is reported next to it.
    """
    training = training_attempts(attempts)
    model = model or fit_load_duration_model(training)
    o = attempt_outcomes(attempts, with_status=True)
    plans = o.groupBy("request_id").agg(
        F.max("concurrency").alias("concurrency"), F.max("file_bytes").alias("file_bytes"),
        F.count(F.lit(1)).alias("attempts"), wall_seconds().alias("observed_wall_s"))
    scored = predict_load_seconds(model, plans)
    rounds = F.ceil(F.col("attempts") / F.greatest(F.col("concurrency"), F.lit(1)))
    return scored.select("request_id", "concurrency", "file_bytes", "attempts",
                         F.col("predicted_s").alias("predicted_attempt_s"),
                         (F.col("predicted_s") * rounds).alias("predicted_wall_s"), "observed_wall_s")
