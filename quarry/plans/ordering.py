"""Places of rows in a global order, without sending all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.tables import stored


def with_place(df: DataFrame, *order: Column, amount: str | None = None) -> DataFrame:
    """``df`` with ``place``, each row's number in ``order`` from 1 on, without gaps.

    Rows are dealt into ranges of the order, each sorted and numbered by one task; prefix
    sums over the ranges' sizes, one row each, give the number of rows before a range.
    With a numeric column ``amount``, ``up_to`` adds it up to and including each row.  Rows
    equal in ``order`` get different places in any order, and share a range.
    """
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "ordered")
    value = F.col(amount) if amount else F.lit(0)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (rows.groupBy("_range").agg(F.count("*").alias("rows"), F.min("_at").alias("first"), F.sum(value).alias("amount"))
              .select("_range", (F.coalesce(F.sum("rows").over(before), F.lit(0)) + 1 - F.col("first")).alias("_shift"),
                      F.coalesce(F.sum("amount").over(before), F.lit(0)).alias("_before")))
    placed = rows.join(F.broadcast(ranges), "_range").withColumn("place", F.col("_at") + F.col("_shift"))
    if amount:
        placed = placed.withColumn("up_to", F.col("_before") + F.sum(value).over(within))
    return placed.drop("_range", "_at", "_shift", "_before")
