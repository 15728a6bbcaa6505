"""k-means over 3-dimensional points (table ``cluster_points``: point_id, features)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import learners as L
from quarry.sources.records import Parsed
from quarry.tables import read_table

DIMENSIONS = 3


def valid_points(points: DataFrame, dims: int = DIMENSIONS) -> Parsed:
    """Points with exactly ``dims`` non-null, non-NaN coordinates; the rest set aside."""
    f = F.col("features")
    ok = (f.isNotNull() & (F.size(f) == dims)
          & F.forall(f, lambda x: x.isNotNull() & ~F.isnan(x)))
    ok = F.coalesce(ok, F.lit(False))
    return Parsed(points.where(ok).select("point_id", "features"), points.where(~ok))


def _points(spark: SparkSession, base_dir: str) -> Parsed:
    return valid_points(read_table(spark, base_dir, "cluster_points"))


def kmeans_three_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """(point_id, prediction) with k = 3, seed 1, at most 20 iterations."""
    return L.kmeans_members(_points(spark, base_dir).valid, k=3, seed=1).select("point_id", "prediction")


def invalid_cluster_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """(point_id, features) of points without exactly three usable coordinates."""
    return _points(spark, base_dir).invalid


def kmeans_cluster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """(cluster, points, centre, cost) of the three clusters."""
    return L.cluster_summary(L.kmeans_members(_points(spark, base_dir).valid, k=3, seed=1), DIMENSIONS)


# --- SQL stating the same results (DuckDB) -------------------------------------------------

CLUSTER_POINT_REJECTS_SQL = """
SELECT point_id, features FROM cluster_points
WHERE NOT coalesce(len(features) = 3
                   AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x))), false)
"""
