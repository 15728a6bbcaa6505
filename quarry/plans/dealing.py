"""Dealing texts to tasks, so that what a task counts has a bounded size.

A task that counts tokens holds every distinct one it has met, which takes many times the
bytes of a compressed file; so the number of tasks follows the text, not the files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.tables import stored

#: Bytes of text whose tokens one task counts.
TASK_BYTES = 2 << 20
#: Rows read one after another that stay together if they have the same key.
BLOCK_BITS = 12


def _tasks(df: DataFrame, size: int, task_bytes: int) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-size // task_bytes))


def _bytes(df: DataFrame, text_col: str) -> int:
    return df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def in_even_shares(df: DataFrame, text_col: str, key: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """``df`` in partitions with about ``task_bytes`` of ``text_col`` each.

    Rows with the same ``key`` stay together, for sums before the next shuffle, but a key
    with very many rows is spread by blocks.  Little text is left as it is.
    """
    size = _bytes(df, text_col)
    if size <= task_bytes:
        return df
    blocks = df.withColumn("_block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS))
    return blocks.repartition(_tasks(df, size, task_bytes), key, "_block").drop("_block")


def in_whole_keys(df: DataFrame, text_col: str, key: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """As ``in_even_shares``, with all rows of a ``key`` in one partition.

    Groups within a key then need no other shuffle.  No key may have much more text than
    ``task_bytes``.
    """
    size = _bytes(df, text_col)
    return df if size <= task_bytes else df.repartition(_tasks(df, size, task_bytes), key)


def for_each_key(df: DataFrame, text_col: str, key: str, count: Callable[[DataFrame], DataFrame],
                 task_bytes: int = TASK_BYTES) -> DataFrame:
    """``count(df)``, for a ``count`` that treats each value of ``key`` separately.

    Keys with more than ``task_bytes`` of text are spread over tasks and summed after another
    shuffle; all others are counted by one task each.
    """
    sizes = stored(df.groupBy(key).agg(F.sum(F.octet_length(text_col)).alias("_bytes")), "text-sizes")
    is_long = F.col("_bytes") > task_bytes
    total, longer = sizes.agg(F.sum("_bytes"), F.count_if(is_long)).first()
    if (total or 0) <= task_bytes:
        return count(df)
    if not longer:
        return count(df.repartition(_tasks(df, total, task_bytes), key))
    long_keys = F.broadcast(sizes.where(is_long).select(key))
    short = df.join(long_keys, key, "left_anti").repartition(_tasks(df, total, task_bytes), key)
    return count(short).unionByName(count(in_even_shares(df.join(long_keys, key, "left_semi"), text_col, key, task_bytes)))
