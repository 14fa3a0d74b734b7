"""Flare forecasting model on the training table, with Spark ML.

A multinomial logistic regression predicts the label (the strongest flare rank of the next
hour) from log flux and its eight rolling features. Classes are weighted by inverse frequency,
because quiet minutes far outnumber flaring ones. Evaluation holds out the latest part of the
timeline (a time-ordered split), so the model never sees minutes after those it is scored on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import US_PER_MINUTE, to_micros
from ..session import materialize
from .training import LABEL_HORIZON_MIN, TRAINING_COLUMNS, features_labels

FEATURES = TRAINING_COLUMNS[1:]
# Rank from which a flare counts as an event to forecast (M class or stronger).
EVENT_RANK = 3
HOLDOUT_FRACTION = 0.2
THRESHOLDS = tuple(round(0.05 * i, 2) for i in range(1, 20))


def _weighted(table: DataFrame) -> DataFrame:
    """Add ``_w``: inverse-frequency class weights. There are at most five labels, so the
    weight table is tiny and broadcast."""
    from pyspark.sql import Window

    counts = table.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    every = Window.partitionBy()
    w = counts.select("label", (F.sum("_n").over(every)
                                / (F.count(F.lit(1)).over(every) * F.col("_n"))).alias("_w"))
    return table.join(F.broadcast(w), "label")


def fit_classifier(table: DataFrame, max_iter: int = 100) -> PipelineModel:
    data = _weighted(table).withColumn("_y", F.col("label").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="_y", weightCol="_w", family="multinomial",
                           maxIter=max_iter, regParam=1e-4, probabilityCol="_p",
                           predictionCol="_pred", rawPredictionCol="_rawp"),
    ])
    return pipeline.fit(data)


def event_probability(model: PipelineModel, table: DataFrame) -> DataFrame:
    """``table`` with ``p_event``: the probability of a rank >= EVENT_RANK label."""
    scored = model.transform(table.withColumn("_w", F.lit(1.0)).withColumn(
        "_y", F.col("label").cast("double")))
    probs = vector_to_array("_p")
    n = F.size(probs)
    p = F.aggregate(F.slice(probs, EVENT_RANK + 1, 10), F.lit(0.0), lambda acc, x: acc + x)
    return scored.withColumn("p_event", F.when(n > EVENT_RANK, p).otherwise(F.lit(0.0))).select(
        *table.columns, "p_event", F.col("_pred").cast("long").alias("predicted_label"))


def _split_time(table: DataFrame, fraction: float):
    us = table.select(to_micros("time").alias("u"))
    cut = us.agg(F.percentile_approx("u", 1.0 - fraction, 10_000).alias("c")).first()["c"]
    return cut


def train_flare_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the classifier trained on the whole table: one row per label and
    feature (standardised scale), plus the intercept."""
    table = materialize(features_labels(spark, root))
    model = fit_classifier(table)
    lr = model.stages[-1]
    labels = [float(x) for x in range(lr.numClasses)]
    rows = []
    matrix = lr.coefficientMatrix.toArray()
    for i, label in enumerate(labels):
        for j, name in enumerate(FEATURES):
            rows.append((int(label), name, float(matrix[i][j])))
        rows.append((int(label), "intercept", float(lr.interceptVector[i])))
    return spark.createDataFrame(rows, "label long, feature string, coefficient double")


def forecast_flare_probability(spark: SparkSession, root: str) -> DataFrame:
    """Every training minute with the probability of an M-or-stronger flare in the next hour,
    from a model trained on the minutes before the hold-out cut; ``holdout`` marks minutes
    the model did not see."""
    table = materialize(features_labels(spark, root))
    cut = _split_time(table, HOLDOUT_FRACTION)
    # A label looks ahead by the horizon, so the last minutes before the cut would leak.
    train = table.filter(to_micros("time") < F.lit(cut - LABEL_HORIZON_MIN * US_PER_MINUTE))
    model = fit_classifier(train)
    scored = event_probability(model, table)
    return scored.select("time", "label", "p_event", "predicted_label",
                         (to_micros("time") >= F.lit(cut)).alias("holdout"))


def forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    """Contingency counts and skill scores on the hold-out, per probability threshold."""
    scored = materialize(forecast_flare_probability(spark, root).filter("holdout"))
    event = F.col("label") >= EVENT_RANK
    # Each scored minute is judged at every threshold (a fixed, small set).
    pairs = scored.withColumn("threshold", F.explode(F.array(*[F.lit(t) for t in THRESHOLDS])))
    yes = F.col("p_event") >= F.col("threshold")
    agg = pairs.groupBy("threshold").agg(
        F.count(F.when(yes & event, 1)).alias("tp"), F.count(F.when(yes & ~event, 1)).alias("fp"),
        F.count(F.when(~yes & event, 1)).alias("fn"), F.count(F.when(~yes & ~event, 1)).alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    pod = F.try_divide(tp, tp + fn)
    far = F.try_divide(fp, tp + fp)
    pofd = F.try_divide(fp, fp + tn)
    hss = F.try_divide(2 * (tp * tn - fp * fn), (tp + fn) * (fn + tn) + (tp + fp) * (fp + tn))
    return agg.select("threshold", "tp", "fp", "fn", "tn", pod.alias("pod"), far.alias("far"),
                      (pod - pofd).alias("tss"), hss.alias("hss")).orderBy("threshold")
