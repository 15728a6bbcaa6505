"""Learners as table-in, table-out operators: MLlib trees, forests, regression and
k-means, and multinomial naive Bayes from its closed form.

Every learner takes explicit training and scoring tables with ``label`` (double)
and ``features`` (vector) columns and returns predictions with plain columns
(arrays instead of vectors), so results can be written anywhere.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType


def with_vector(df: DataFrame, array_col: str = "features") -> DataFrame:
    """Replace an array<double> column by an MLlib dense vector of the same name."""
    return df.withColumn(array_col, array_to_vector(F.col(array_col)))


def settled(train: DataFrame) -> DataFrame:
    """Distinct training rows, ``copies`` counting each, as vectors in an order of their own.

    MLlib's trees sample by partition and position, so rows are dealt and sorted by
    content: how the input was stored doesn't change what is learned.  The number of
    partitions is the session's ``spark.sql.shuffle.partitions``.
    """
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = train.groupBy("label", "features").agg(F.count(F.lit(1)).cast("double").alias("copies"))
    dealt = rows.withColumn("_key", F.xxhash64("label", "features")).repartition(parts, "_key").sortWithinPartitions("_key")
    return with_vector(dealt.drop("_key"))


def naive_bayes_classify(train: DataFrame, test: DataFrame, smoothing: float = 1.0, max_classes: int = 100_000) -> DataFrame:
    """Multinomial naive Bayes: (label, prediction, probability) for every test row.

    A class c scores ``ln((n_c + s) / (n + C s)) + sum_j x_j ln((S_cj + s) / (S_c + D s))``
    with s the smoothing, n training rows, C the distinct training labels, D features,
    S_cj the sum of feature j over class c and S_c their total; ties go to the
    smaller label.  The per-class sums are one vector aggregate (partial sums per
    task); they are collected, one row per class, so more than ``max_classes`` are refused; scoring is one matrix product per Arrow
    batch against those C x D log-probabilities.
    """
    per_class = (with_vector(train).groupBy("label")
                 .agg(F.count(F.lit(1)).alias("n"), Summarizer.sum(F.col("features")).alias("s")))
    rows = sorted(per_class.limit(max_classes + 1).collect(), key=lambda r: r["label"])
    if len(rows) > max_classes:
        raise ValueError(f"more than {max_classes} classes")
    labels = np.array([r["label"] for r in rows], dtype=float)
    counts = np.array([r["n"] for r in rows], dtype=float)
    sums = np.array([r["s"].toArray() for r in rows]) if rows else np.zeros((0, 0))
    width = sums.shape[1]
    log_prior = np.log((counts + smoothing) / (counts.sum() + len(rows) * smoothing))
    log_theta = np.log((sums + smoothing) / (sums.sum(axis=1, keepdims=True) + width * smoothing))

    @F.pandas_udf(ArrayType(DoubleType()))
    def probability(features: pd.Series) -> pd.Series:
        if len(features) == 0 or len(labels) == 0:
            return pd.Series([None] * len(features), dtype="object")
        scores = np.stack(features.to_numpy()) @ log_theta.T + log_prior
        weights = np.exp(scores - scores.max(axis=1, keepdims=True))
        return pd.Series(list(weights / weights.sum(axis=1, keepdims=True)))

    scored = test.select("label", probability(F.col("features")).alias("probability"))
    ordered = F.array(*(F.lit(float(c)) for c in labels)).cast("array<double>")
    best = F.element_at(ordered, F.array_position("probability", F.array_max("probability")).cast("int"))
    return scored.select("label", best.alias("prediction"), "probability")


def naive_bayes_predict(train: DataFrame, test: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """(label, prediction) of ``naive_bayes_classify``."""
    return naive_bayes_classify(train, test, smoothing).select("label", "prediction")


def with_classes(df: DataFrame, num_classes: int | None) -> DataFrame:
    """Mark ``label`` as nominal with ``num_classes`` values, so probability vectors have
    one entry per class even when the largest class is missing from training."""
    if not num_classes:
        return df
    meta = {"ml_attr": {"type": "nominal", "name": "label", "num_vals": int(num_classes)}}
    return df.withColumn("label", F.col("label").alias("label", metadata=meta))


def tree_classifier(train: DataFrame, test: DataFrame, max_depth: int = 5, max_bins: int = 32,
                    seed: int = 1, num_classes: int | None = None) -> DataFrame:
    """(label, prediction, probability) from one Gini classification tree."""
    model = DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, maxBins=max_bins,
                                   seed=seed, weightCol="copies").fit(with_classes(settled(train), num_classes))
    out = model.transform(with_vector(test))
    return out.select("label", "prediction", vector_to_array("probability").alias("probability"))


def forest_classifier(train: DataFrame, test: DataFrame, trees: int = 20, max_depth: int = 5,
                      seed: int = 1, num_classes: int | None = None) -> DataFrame:
    """(label, prediction, probability) from a bagged forest of Gini trees."""
    model = RandomForestClassifier(numTrees=trees, impurity="gini", maxDepth=max_depth,
                                   seed=seed, weightCol="copies").fit(with_classes(settled(train), num_classes))
    out = model.transform(with_vector(test))
    return out.select("label", "prediction", vector_to_array("probability").alias("probability"))


def tree_regressor(train: DataFrame, test: DataFrame, max_depth: int = 5, max_bins: int = 32,
                   seed: int = 1) -> DataFrame:
    """(label, prediction) from one variance-impurity regression tree."""
    model = DecisionTreeRegressor(impurity="variance", maxDepth=max_depth, maxBins=max_bins,
                                  seed=seed, weightCol="copies").fit(settled(train))
    return model.transform(with_vector(test)).select("label", "prediction")


def forest_regressor(train: DataFrame, test: DataFrame, trees: int = 20, max_depth: int = 5,
                     seed: int = 1) -> DataFrame:
    """(label, prediction) from a bagged forest of regression trees."""
    model = RandomForestRegressor(numTrees=trees, impurity="variance", maxDepth=max_depth,
                                  seed=seed, weightCol="copies").fit(settled(train))
    return model.transform(with_vector(test)).select("label", "prediction")


def accuracy(predictions: DataFrame) -> DataFrame:
    """(tested, accuracy): share of rows whose prediction equals the label."""
    hit = F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)
    return predictions.agg(F.count(F.lit(1)).alias("tested"), F.avg(hit).alias("accuracy"))


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """(label, prediction, lines) for every pair that occurs."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("lines"))


# --- regression on sparse samples ------------------------------------------------------------

def sparse_vector(indices: str, values: str, width: int) -> Column:
    """An MLlib sparse vector of ``width`` entries from zero-based index and value arrays."""
    fields = F.struct(F.lit(0).alias("type"), F.lit(width).alias("size"),
                      F.col(indices).alias("indices"), F.col(values).alias("values"))
    return F.from_json(F.to_json(F.struct(fields.alias("v"))), StructType().add("v", VectorUDT()))["v"]


def elastic_net_fit(samples: DataFrame, max_iter: int = 10, reg_param: float = 0.3,
                    elastic_net: float = 0.8):
    """Elastic-net least squares with standardised features and an intercept."""
    from pyspark.ml.regression import LinearRegression
    lr = LinearRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net,
                          standardization=True, fitIntercept=True)
    return lr.fit(samples)


# --- clustering -------------------------------------------------------------------------------

def kmeans_members(points: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 20,
                   tol: float = 1e-4) -> DataFrame:
    """``points`` (point_id, features) with their cluster as ``prediction``, from k-means
    (Euclidean, k-means|| initialisation)."""
    from pyspark.ml.clustering import KMeans
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, distanceMeasure="euclidean",
                   featuresCol="vector").fit(points.select(array_to_vector("features").alias("vector")))
    assigned = model.transform(points.withColumn("vector", array_to_vector("features")))
    return assigned.select("point_id", "features", F.col("prediction").cast("int").alias("prediction"))


def cluster_summary(members: DataFrame, dims: int) -> DataFrame:
    """(cluster, points, centre, cost): size, member mean and within-cluster squared
    distance of each cluster.  The centre table has one row per cluster, so it is
    broadcast back to the members to sum their distances."""
    members = members.withColumnRenamed("prediction", "cluster")
    centres = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("points"),
        F.array(*[F.avg(F.col("features")[i]) for i in range(dims)]).alias("centre"))
    dist = F.aggregate(F.zip_with("features", "centre", lambda a, b: (a - b) * (a - b)),
                       F.lit(0.0), lambda acc, x: acc + x)
    cost = (members.join(F.broadcast(centres.select("cluster", "centre")), "cluster")
                   .groupBy("cluster").agg(F.sum(dist).alias("cost")))
    return centres.join(cost, "cluster").select(F.col("cluster").cast("int"), "points", "centre", "cost")


def regression_error(predictions: DataFrame) -> DataFrame:
    """(tested, rmse, label_sd): root mean squared error and the labels' population
    standard deviation, the error of always predicting the mean."""
    err = F.col("prediction") - F.col("label")
    return predictions.agg(F.count(F.lit(1)).alias("tested"), F.sqrt(F.avg(err * err)).alias("rmse"),
                           F.stddev_pop("label").alias("label_sd"))
