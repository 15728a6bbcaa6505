"""Dealing documents into shards by vector bin packing.

Bytes, tokens and rows are balanced together.  Equal texts form a group.  Groups that
matter for the balance are placed one by one, all others in bundles by hash, so the number
of units to place depends on the number of shards and not on that of documents.  Each unit
goes, largest first, to the shard where the dot product of its size with the residual
capacity is highest among those with room for its bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.rows import checkpointed

#: Groups above a shard's capacity divided by this are placed by themselves.
FINE = 256
#: Groups above a shard's capacity divided by this are split: a hot text must not fill a shard.
COARSE = 2
#: Rows numbered by one task.
RUN = 200_000


def place(units: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each of ``units``, whose columns (the first is binding) are shares of all."""
    residual = np.full((shards, units.shape[1]), 1 / shards)
    chosen = np.zeros(len(units), np.int32)
    for i in np.argsort(-units.max(axis=1), kind="stable"):
        fits = residual[:, 0] >= units[i, 0]
        score = np.where(fits, residual @ units[i], -np.inf) if fits.any() else residual[:, 0]
        chosen[i] = score.argmax()
        residual[chosen[i]] -= units[i]
    return chosen


def shard(docs: DataFrame, tokens: Column, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
          carry: tuple[str, ...] = ()) -> DataFrame:
    """Each row's id and ``carry`` columns with ``size``, ``tokens``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes and one more, ``tokens`` the number given for it, as by
    ``packing.packed_tokens``; a null text is empty.  Slots count from 0 in each shard without gaps.  Equal texts share
    a shard unless they hold over half of one.  An empty table gives an empty table.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpointed(docs.select(
        F.col(id_col).alias("_id"), *(F.col(c) for c in carry), (F.octet_length(text) + 1).cast("long").alias("size"),
        tokens.cast("long").alias("tokens"),
        F.xxhash64(text).alias("_group")).withColumn("_row", F.monotonically_increasing_id()))
    sums = [F.sum("size"), F.sum("tokens"), F.count("*")]
    total = [max(1, n or 0) for n in rows.agg(*sums).first()]
    share = F.greatest(*(s / t for s, t in zip(sums, total)))
    # at most 3 * shards * FINE groups have such a share of one of the three sums
    heavy = F.broadcast(rows.groupBy("_group").agg((share * shards).alias("_share")).where(f"_share > {1 / FINE}"))
    parts = F.when(F.col("_share") > 1 / COARSE, F.ceil(F.col("_share") * FINE / 4)).otherwise(1)
    unit = (F.when(F.col("_share").isNull(), F.xxhash64(F.lit(-1), F.pmod("_group", F.lit(shards * FINE))))
             .otherwise(F.xxhash64(F.pmod(F.xxhash64("_row"), parts), "_group")))
    rows = rows.join(heavy, "_group", "left").withColumn("_unit", unit).drop("_share", "_group")
    units = rows.groupBy("_unit").agg(*sums).collect()
    sizes = np.array([[n / t for n, t in zip(u[1:], total)] for u in units]).reshape(-1, 3)
    placed = docs.sparkSession.createDataFrame([(u[0], int(s)) for u, s in zip(units, place(sizes, shards))], "_unit long, shard int")

    runs = total[2] // (shards * RUN) + 1
    rows = (rows.join(F.broadcast(placed), "_unit").drop("_unit").withColumn("_run", F.pmod(F.xxhash64("_row"), F.lit(runs))))
    before = Window.partitionBy("shard").orderBy("_run")
    bases = rows.groupBy("shard", "_run").count().select("shard", "_run", (F.sum("count").over(before) - F.col("count")).alias("_base"))
    inside = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("_row"))
    return (rows.withColumn("slot", inside - 1).join(F.broadcast(bases), ["shard", "_run"])
            .select(F.col("_id").alias(id_col), *carry, "size", "tokens", "shard", (F.col("slot") + F.col("_base")).alias("slot")))
