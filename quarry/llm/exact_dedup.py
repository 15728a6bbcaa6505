"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each step only looks at what the step before left together.  Lengths that occur once
settle their documents; of the others, the first characters are hashed; and only texts
that agree in both are hashed in full.  What survives a step is kept as hash buckets in a
broadcast table of fixed size: a bucket shared by chance costs a needless hash, never a
wrong answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import bucket, checkpointed, join_groups, same_row, split_by_key, with_key, without

#: Characters of the prefix that is hashed before the whole text.
PREFIX = 256


def _repeated(buckets: Column, rows: DataFrame) -> DataFrame:
    return F.broadcast(rows.groupBy(buckets.alias("_bucket")).count().where("count > 1").select("_bucket"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: its id, the columns named in ``carry``, and its group.

    The group of equal texts is described by ``keep_id`` (the group's largest id),
    ``group_size`` and ``kept``, true for exactly one row of each group.  A null text equals
    the empty text; a null id counts as smaller than any other; of rows that also share the
    id, any one stays.  An empty table gives an empty table.
    """
    docs = docs.select(id_col, text_col, *carry)
    text = F.coalesce(F.col(text_col), F.lit(""))
    length, prefix = bucket(F.octet_length(text)), bucket(F.octet_length(text), F.substring(text, 1, PREFIX))
    by_length = docs.withColumn("_bucket", length).join(_repeated(length, docs), "_bucket", "left_semi").drop("_bucket")
    same_prefix = _repeated(prefix, by_length).withColumn("_open", F.lit(True))

    rows = checkpointed(
        docs.withColumn("_bucket", prefix).join(same_prefix, "_bucket", "left")
            .withColumn("_hash", F.when(F.col("_open"), F.sha2(text, 256)))
            .withColumn("_row", F.monotonically_increasing_id())
            .select(id_col, *carry, "_hash", "_row"))
    single = (rows.where("_hash IS NULL").drop("_hash", "_row")
                  .withColumns({"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}))
    rest = rows.where("_hash IS NOT NULL")
    groups = (rest.groupBy("_hash")
                  .agg(F.max(F.struct(F.col(id_col).alias("id"), F.col("_row").alias("row"))).alias("_keep"),
                       F.count("*").alias("group_size")))
    grouped = (join_groups(rest, groups, "_hash", "group_size")
               .withColumns({"keep_id": F.col("_keep.id"), "kept": F.col("_keep.row") == F.col("_row")})
               .drop("_hash", "_row", "_keep"))
    return single.unionByName(grouped)


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    keyed = with_key(docs, id_col, text_col)
    copies = checkpointed(exact_duplicates(keyed.select("id", "text_hash", F.col(f"doc.{text_col}").alias("text")),
                                           "id", "text", carry=("text_hash",)).where("group_size > 1"))
    stays = copies.groupBy("id", "text_hash").agg(F.max("kept").alias("stays"), F.count("*").alias("times"))
    rest = without(keyed, stays.where("NOT stays OR times > 1"), ["id", "text_hash"])
    near, _ = split_by_key(keyed, stays.where("stays AND times > 1"), ["id", "text_hash"])
    repeated = stays.where("stays AND times > 1")
    once = near.join(repeated, same_row(near, repeated, ["id", "text_hash"]), "left_semi").dropDuplicates(["id", "text_hash"])
    return rest.unionByName(once).select("doc.*")
