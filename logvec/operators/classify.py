"""Models over daily activity datasets: who produced a day, and is it abnormal.

A (host, day) sample is its three 1,440-slot vectors folded into hourly
sums (3 x 24 features), which keeps the daily rhythm and is small enough for
Spark ML to train without gathering samples anywhere.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvec.specs import FLOW_FEATURES

HOURS = 24


def hourly(vector_col: str) -> F.Column:
    """Sum each hour's 60 slots of a 1,440-slot vector."""
    v = F.col(vector_col)
    return F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)),
                       lambda h: F.aggregate(F.slice(v, h * 60 + 1, 60), F.lit(0.0),
                                             lambda acc, x: acc + x))


def sample_features(samples: DataFrame, features: tuple[str, ...] = FLOW_FEATURES) -> DataFrame:
    """One row per (split, host, day) with a dense feature vector of hourly sums."""
    folded = samples.select("split", "host", "host_index", "cohort", "day", "feature",
                            hourly("vector").alias("_hourly"))
    wide = (folded.groupBy("split", "host", "host_index", "cohort", "day")
            .pivot("feature", list(features)).agg(F.first("_hourly")))
    return wide.select("split", "host", "host_index", "cohort", "day",
                       array_to_vector(F.concat(*[F.col(f) for f in features])).alias("features"))


def fit_identity(train: DataFrame, seed: int = 7):
    """Multiclass model predicting ``host_index`` from a day's features."""
    model = LogisticRegression(labelCol="label", featuresCol="features", family="multinomial",
                               maxIter=80, regParam=0.001, standardization=True)
    return model.fit(train.withColumn("label", F.col("host_index").cast("double")))


def predict_identity(model, samples: DataFrame, roster: DataFrame) -> DataFrame:
    """Predicted roster host for each sample, mapped back through the stored index."""
    scored = model.transform(samples).select(
        "host", "day", F.col("prediction").cast("int").alias("_index"))
    names = roster.select(F.col("host_index").alias("_index"), F.col("host").alias("predicted_host"))
    return scored.join(names, "_index", "left").select("host", "day", "predicted_host")


def fit_abnormal(train: DataFrame):
    """Binary model of the abnormal cohort, classes weighted to balance.

    With samples of one class only, all weigh the same and the model always names that class.
    """
    labelled = train.withColumn("label", (F.col("cohort") == "abnormal").cast("double"))
    share = labelled.agg(F.avg("label")).first()[0]
    share = share if share and share < 1 else 0.5
    weighted = labelled.withColumn(
        "weight", F.when(F.col("label") == 1.0, 0.5 / share).otherwise(0.5 / (1 - share)))
    model = LogisticRegression(labelCol="label", featuresCol="features", weightCol="weight",
                               maxIter=60, regParam=0.01, elasticNetParam=0.0,
                               standardization=True)
    return model.fit(weighted)


def score_abnormal(model, samples: DataFrame) -> DataFrame:
    scored = model.transform(samples)
    score = vector_to_array("probability")[1]
    return scored.select("host", "day", score.alias("abnormal_score"),
                         (score >= 0.5).alias("predicted_abnormal"))
