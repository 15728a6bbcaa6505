"""Top-k per group.

``row_number() <= k`` over a window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each group
ships at most k rows per map task however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group by ``order_cols`` (ties must be broken there)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))
