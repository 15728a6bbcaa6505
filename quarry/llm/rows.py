"""Joins and intermediate tables that stay even when one key holds much of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

#: Rows of the broadcast table that marks hash buckets; fixed, whatever the input's size.
BUCKETS = 1 << 18


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    sc = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


def with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` as one column ``doc``, so that no name can clash, beside ``id`` and ``text_hash``."""
    return docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"),
                       F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"))


def bucket(*columns: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int")


def same_row(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality of ``columns`` in which null equals null."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def split_by_key(rows: DataFrame, keys: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may match ``keys`` on ``columns``, and those that certainly don't.

    A table of at most ``BUCKETS`` hash buckets is broadcast, so rows that match nothing
    are told apart where they are read and needn't be shuffled with their texts.
    """
    marks = F.broadcast(keys.select(bucket(*(F.col(c) for c in columns)).alias("_bucket")).distinct())
    marked = rows.withColumn("_bucket", bucket(*(F.col(c) for c in columns)))
    return (marked.join(marks, "_bucket", "left_semi").drop("_bucket"),
            marked.join(marks, "_bucket", "left_anti").drop("_bucket"))


def without(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` whose ``columns`` aren't listed in ``keys``."""
    near, far = split_by_key(rows, keys, columns)
    return far.unionByName(near.join(keys, same_row(near, keys, columns), "left_anti"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Each of ``rows`` with its group's columns; ``size`` counts the rows of a group.

    Groups of at least a ten-thousandth of all rows number 10,000 at most: they are
    broadcast, so their rows stay where they are.  All other groups are small enough for
    one task each and are joined by shuffling.  ``rows`` is read twice; pass a stored table.
    """
    large = max(1000, rows.count() // 10_000)
    hot = F.broadcast(groups.where(F.col(size) >= large))
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(groups.where(F.col(size) < large), key))
