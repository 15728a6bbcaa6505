"""Benchmark passages in documents: a containment join over each item's rarest words.

A window of an item occurs in a document only if every one of its words does, so looking
for one of them suffices.  Words are ordered by how often the corpus uses them, and each
window is looked for by its rarest word: its anchor.  Where a document holds an anchor,
length and position must leave room for a window; then the words to both sides are
compared one by one.  Windows that overlap mostly share their anchor, so an item costs a
few lookups, not one for each window.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.rows import checkpointed, with_key, without

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Rows of benchmark words that are broadcast at once; more are looked up in several passes.
MAX_BROADCAST = 500_000
#: Words of a document that are looked up together.
CHUNK = 500


def _words(text: Column) -> Column:
    """The words of ``text`` from position 1 on, after an empty entry at 0; one more may end it."""
    return F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit(""))), SEPARATORS)


def _word_count(words: Column) -> Column:
    return F.size(words) - 1 - (F.element_at(words, -1) == "").cast("int") * (F.size(words) > 1).cast("int")


def _lower(word: Column) -> Column:
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _blocks(small: DataFrame, key: str) -> Iterator[DataFrame]:
    """``small`` in parts that are each fit to be broadcast."""
    parts = small.count() // MAX_BROADCAST + 1
    for part in range(parts):
        yield F.broadcast(small.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part))


def _union(tables: list[DataFrame]) -> DataFrame:
    found = tables[0]
    for t in tables[1:]:
        found = found.unionByName(t)
    return found


def _anchors(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """(key, word, left, right, window, items): the rarest word of every window of the items.

    ``left`` and ``right`` are the words beside it, the nearest first.
    """
    listed = checkpointed(items.select(F.col("item_id"), _words(F.col("text")).alias("words"))
                          .withColumn("n", _word_count(F.col("words"))).where("n > 0")
                          .withColumn("words", F.transform(F.slice("words", 2, F.col("n")), _lower))
                          .groupBy("words", "n").agg(F.collect_set("item_id").alias("items"))
                          .withColumn("item", F.monotonically_increasing_id()))
    placed = listed.select("item", "n", F.posexplode("words").alias("at", "word")).withColumn("key", _key(F.col("word")))
    wanted = checkpointed(placed.select("key").distinct())
    used = docs.select(F.explode_outer(_words(F.col("text"))).alias("word")).select(_key(F.col("word")).alias("key"))
    uses = _union([used.join(part, "key").groupBy("key").count() for part in _blocks(wanted, "key")])
    window = Window.partitionBy("item").orderBy("at").rowsBetween(0, width - 1)
    rarest = (placed.join(uses, "key", "left")
              .withColumn("rarest", F.min(F.struct(F.coalesce("count", F.lit(0)).alias("uses"), "key", "at")).over(window))
              .where(f"at = 0 OR at <= n - {width}")
              .select("item", F.col("rarest.at").alias("at"), F.col("rarest.uses").alias("uses")).distinct())
    at, reach = F.col("at"), width - 1
    before = F.least(at, F.lit(reach))
    return (rarest.where("uses > 0").join(listed, "item")
            .select(F.element_at("words", at + 1).alias("anchor"),
                    F.reverse(F.slice("words", at - before + 1, before)).alias("left"),
                    F.slice("words", at + 2, F.lit(reach)).alias("right"),
                    F.least(F.col("n"), F.lit(width)).alias("window"), "items")
            .withColumn("key", _key(F.col("anchor"))))


def _agreeing(found: Column, expected: Column) -> Column:
    """How many words of ``found`` equal those of ``expected`` before the first that differs."""
    differs = F.array_position(F.zip_with(found, expected, lambda x, y: _lower(x) == y), F.lit(False))
    return F.when(differs == 0, F.size(found)).otherwise(differs - 1).cast("int")


def _chunks(docs: DataFrame, reach: int) -> DataFrame:
    """The words of every text in chunks, so that what is looked at beside a word stays short.

    ``words`` has an empty entry at 0, then the chunk's ``CHUNK`` words from ``core`` on
    between up to ``reach`` of its neighbours' words; ``skipped`` words come before it.
    """
    def chunk(k: Column) -> Column:
        skipped = F.greatest(k * CHUNK - reach, F.lit(0))
        kept = F.least((k + 1) * CHUNK + reach, F.col("n")) - skipped
        return F.struct(k.alias("chunk"), skipped.alias("skipped"), (k * CHUNK - skipped + 1).alias("core"),
                        F.concat(F.array(F.lit("")), F.slice("all", skipped + 2, kept)).alias("words"))

    cut = (docs.select("id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), _words(F.col("text")).alias("all"))
           .withColumn("n", _word_count(F.col("all"))))
    last = F.greatest(F.ceil(F.col("n") / CHUNK).cast("int") - 1, F.lit(0))
    return cut.select("id", "text_hash", "n", F.explode_outer(F.transform(F.sequence(F.lit(0), last), chunk)).alias("c")).select("id", "text_hash", "n", "c.*")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", width: int = 13) -> DataFrame:
    """One row per row of ``docs``: id, ``text_hash``, ``n_words``, ``n_hit`` and ``items``.

    A window is ``width`` consecutive words of an item, or the whole item if it is
    shorter; A-Z are lower-cased.  ``n_hit`` counts the document's words inside occurring
    windows, ``items`` lists the ids of items with such windows.  Null and wordless texts
    have no words and no hits, and items without words occur nowhere; null item ids are
    not listed.  Rows that repeat id and text each get their row.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    anchors = checkpointed(_anchors(docs, items, width))
    words = (_chunks(docs, width - 1)
             .select("*", F.posexplode_outer("words").alias("at", "word"))
             .withColumn("key", F.when(F.col("at").between(F.col("core"), F.col("core") + (CHUNK - 1)), _key(F.col("word")))))
    at, last = F.col("at"), F.size("words") - 1
    before, after = F.greatest(F.lit(0), F.least(at - 1, F.size("left"))), F.least(last - at, F.size("right"))
    # the empty entry at 0 matches no anchor; that of the first chunk stands for the document itself
    found = _union([
        words.join(part, "key", "left")
             .where((at == 0) | ((_lower(F.col("word")) == F.col("anchor")) & (before + after + 1 >= F.col("window"))))
             .withColumns({"before": _agreeing(F.reverse(F.slice("words", at - before + 1, before)), F.slice("left", 1, before)),
                           "after": _agreeing(F.slice("words", at + 2, after), F.slice("right", 1, after))})
             .withColumn("occurs", F.expr("at > 0 AND before + after + 1 >= window"))
             .select("id", "text_hash", "n", F.when((at == 0) & (F.col("chunk") == 0), int(i == 0)).otherwise(0).alias("rows"),
                     F.when(F.col("occurs"), F.col("items")).alias("items"),
                     F.when(F.col("occurs"), F.struct((F.col("skipped") + at - F.col("before")).alias("first"),
                                                      (F.col("skipped") + at + F.col("after")).alias("last"))).alias("span"))
        for i, part in enumerate(_blocks(anchors, "key"))])
    inside = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    return (found.groupBy("id", "text_hash")
            .agg(F.sum("rows").alias("rows"), F.max("n").cast("long").alias("n_words"),
                 F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
            .select(F.col("id").alias(id_col), "text_hash", "n_words",
                    F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
                    F.array_distinct(F.flatten("items")).alias("items"),
                    F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row"))


def is_contaminated(share: int = 20) -> Column:
    """Whether benchmark windows cover at least one in ``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that ``is_contaminated`` names, all columns kept."""
    found = contamination(docs, items, id_col, text_col).withColumnRenamed(id_col, "id").where(is_contaminated())
    return without(with_key(docs, id_col, text_col), checkpointed(found.select("id", "text_hash")), ["id", "text_hash"]).select("doc.*")
