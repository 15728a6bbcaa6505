"""Document fingerprints from spot signatures: content words that follow a common word.

Common words are anchors.  Each chain of content words that starts right after an anchor is a
signature; a document's fingerprint is the set of them.  Prose has such spots everywhere,
while menus, lists and boilerplate hardly have any, so pages that share an article look alike
whatever surrounds it.  Fingerprints are compared by Jaccard similarity.  Two sets can't be
more alike than their sizes are, so a search only compares sets of neighbouring size classes,
and only where they share one of their rarest signatures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.tables import stored

#: Articles, prepositions and the like in English, German, French and Spanish.
ANCHORS = """
    a an and as at by for from in is of on that the to was with
    auf das dem den der des die ein eine im in ist mit und von zu
    au aux avec dans de des du elle en est et il la le les par pour que qui sur un une
    al con de del el en es la las los para por que se su un una y
"""


def spots(text: Column, anchors: str = ANCHORS, chain: int = 3) -> Column:
    """The sorted distinct hashes of the chains of ``chain`` content words after an anchor.

    Words are runs of letters and digits, lower-cased; the start of a text counts as an
    anchor.  A text of fewer content words has one signature, of all its words.  Null
    texts and those without words have none.
    """
    common = sorted(set(anchors.split()))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    placed = lambda all_words: F.filter(F.transform(all_words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: ~x["w"].isin(common))

    def chains(content: Column) -> Column:
        after_anchor = lambda j: (j == 0) | (F.get(content, j)["i"] > F.get(content, j - 1)["i"] + 1)
        starts = F.filter(F.sequence(F.lit(0), F.size(content) - chain), after_anchor)
        return F.transform(starts, lambda j: F.hash(*(F.get(content, j + k)["w"] for k in range(chain))))

    def signatures(all_words: Column) -> Column:
        # arrays of one element bind a value, so that it is computed once for each text
        found = F.transform(F.array(placed(all_words)), lambda c: F.when(F.size(c) >= chain, chains(c)).otherwise(F.array(F.hash(all_words))))[0]
        return F.when(F.size(all_words) > 0, F.sort_array(F.array_distinct(found))).otherwise(F.array().cast("array<int>"))

    return F.transform(F.array(F.coalesce(words, F.array().cast("array<string>"))), signatures)[0]


def fingerprint(signatures: Column) -> Column:
    """The set as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(signatures, lambda s: F.substring(F.hex(s.cast("long") + (1 << 33)), 2, 8)), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two sets, or 0 where it is below ``at_least``.

    Sets whose sizes alone rule that out aren't intersected.  Two empty sets are alike.
    """
    common = F.size(F.array_intersect(a, b))
    jaccard = common / (F.size(a) + F.size(b) - common)
    smaller, larger = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    return (F.when(larger == 0, 1.0).when(smaller < at_least * larger, 0.0)
            .otherwise(F.when(jaccard >= at_least, jaccard).otherwise(0.0)))


def alike(queries: DataFrame, docs: DataFrame, at_least: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(query_id, id, likeness) for each of ``queries`` and each of ``docs`` that is at least so alike.

    Rows without signatures match nothing.  Repeated rows match as often as they come.
    """
    def sets(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id_col).alias("id"), spots(F.col(text_col)).alias("spots")).where("size(spots) > 0")
                .withColumns({"row": F.monotonically_increasing_id(), "size_class": F.floor(F.log(F.size("spots")) / -math.log(at_least) + 1e-9)}))

    asked, known = stored(sets(queries), "queries"), stored(sets(docs), "fingerprints")
    holders = known.select(F.explode("spots").alias("spot")).groupBy("spot").agg(F.count("*").alias("holders"))

    def rarest(rows: DataFrame) -> DataFrame:
        """The signatures of which two sets so alike share at least one."""
        rare_first = Window.partitionBy("row").orderBy(F.coalesce("holders", F.lit(0)), "spot")
        return (rows.select("row", "size_class", F.size("spots").alias("n"), F.explode("spots").alias("spot")).join(holders, "spot", "left")
                .withColumn("rank", F.row_number().over(rare_first))
                .where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * at_least - 1e-9) + 1).select("row", "size_class", "spot"))

    near = rarest(asked).withColumn("size_class", F.explode(F.array(*(F.col("size_class") + d for d in (-1, 0, 1)))))
    pairs = (near.withColumnRenamed("row", "query").join(rarest(known), ["spot", "size_class"]).select("query", "row").distinct())
    compared = (pairs.join(known.select("row", "id", "spots"), "row")
                .join(asked.select(F.col("row").alias("query"), F.col("id").alias("query_id"), F.col("spots").alias("asked")), "query"))
    return (compared.select("query_id", "id", likeness(F.col("asked"), F.col("spots"), at_least).alias("likeness"))
            .where("likeness > 0"))
