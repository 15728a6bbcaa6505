"""Near duplicates: a Jaccard join over word shingles with PartEnum signatures.

Sets of similar size share a band.  A band divides the domain of shingle hashes into
partitions; two sets that differ in k shingles can disagree in k partitions at most, so
of more than k non-empty ones at least one holds the same shingles in both.  The
signatures enumerate these partitions: each is a hash of what one partition holds.

A set's surplus, its non-empty partitions less the k that a partner may spoil, is how many
signatures it must share with any partner.  Sets that share fewer with all others drop out
before any pair is formed, and a set's most frequent signatures, up to that surplus less
one, can be ignored; this keeps passages that many documents quote from linking them all.
What remains falls into small families, within which sets are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.components import connected_components
from quarry.llm.rows import checkpointed, join_groups, same_row, split_by_key, with_key, without
from quarry.llm.shingles import BASE, INVERSE, U, mixed, shingle_set
from quarry.tables import stored

#: Partitions of a band for each shingle of its largest set.
DENSITY = 0.4
#: Sets that one task compares with each other.
BLOCK = 1000
#: Sets of a family of several blocks that every block sees.
PIVOTS = 50


def signatures(hashes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Signatures of a set in its bands, each with the number that any partner shares.

    A set whose partitions are too few to promise a shared one also signs finer ones, in
    the end one for each shingle.  Of two such partners both do, so no pair is lost.
    """
    size, band = len(hashes), len(hashes).bit_length()
    for top in (band, band + 1):
        largest = min(size * 100 // percent, (1 << top) - 1)
        if top > band and largest < 1 << band:
            continue  # its partners are all in its own band
        spoiled = (size + largest) * (100 - percent) // (100 + percent)
        for level, density in enumerate((DENSITY, 4 * DENSITY, None)):
            if density is None:
                yield mixed(hashes + U(top * 4 + level)), 1
                break
            parts = U(int(density * (1 << top)) + 1)
            part = ((hashes >> U(32)) * parts) >> U(32)
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            held = np.add.reduceat(hashes * U(BASE), starts) + part[starts] * U(INVERSE)
            yield mixed(held + U(top * 4 + level)), max(1, len(starts) - spoiled)
            if len(starts) > spoiled:
                break


def set_key(hashes: np.ndarray) -> int:
    """A hash of the whole set, equal for equal sets."""
    return int(mixed(hashes.sum(keepdims=True) * U(BASE) + U(len(hashes))).view(np.int64)[0])


def _sign(percent: int, words: int, doc_type: pa.StructType):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield _signed(part, percent, words, doc_type)
    return sign


def _signed(batch: pa.RecordBatch, percent: int, words: int, doc_type: pa.StructType) -> pa.RecordBatch:
    """A row for each signature, and one for each document, told apart by column ``doc``."""
    sigs, keys, shares, sizes = [], [], [], []
    for text in batch.column("text").to_pylist():
        hashes = shingle_set(text, words)
        key = set_key(hashes)
        sizes.append((len(hashes), key))
        for signed, share in signatures(hashes, percent) if len(hashes) else ():
            sigs.append(signed)
            keys.append(np.full(len(signed), key))
            shares.append(np.full(len(signed), share, np.int32))
    docs, n = len(sizes), sum(map(len, sigs))
    size, key = np.array(sizes, np.int64).reshape(-1, 2).T
    sig = np.concatenate([*sigs, mixed(key.astype(U) + np.arange(docs, dtype=U))]).view(np.int64)
    rows = pa.array(np.concatenate([np.zeros(n, np.int64), np.arange(docs)]), mask=np.arange(n + docs) < n)
    fields = [batch.column("id"), batch.column("text_hash"), pa.array(size)]
    doc = pa.StructArray.from_arrays([x.cast(f.type).take(rows) for x, f in zip(fields, doc_type)], fields=list(doc_type),
                                     mask=pa.array(np.arange(n + docs) < n))
    return pa.RecordBatch.from_arrays(
        [pa.array(sig), pa.array(np.concatenate([*keys, key]).astype(np.int64)),
         pa.array(np.concatenate([*shares, np.zeros(docs, np.int32)]).astype(np.int32)), doc],
        names=["signature", "set_key", "share", "doc"])


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first one that links reach, by exact intersections."""
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(elements, kind="stable")
    new = np.concatenate([[True], elements[order][1:] != elements[order][:-1]])
    starts = np.flatnonzero(new)
    lengths, holders = np.diff(np.append(starts, len(order))), owner[order]
    run = np.empty(len(order), np.int64)
    run[order] = np.cumsum(new) - 1
    labels = np.arange(len(sets))
    for i, own in enumerate(np.split(run, np.cumsum(sizes)[:-1])):
        own = own[lengths[own] > 1]
        n = lengths[own]
        at = np.arange(n.sum()) + np.repeat(starts[own] - np.cumsum(n) + n, n)
        common = np.bincount(holders[at], minlength=len(sets))
        near = labels[100 * common >= percent * (sizes[i] + sizes - common)]
        if len(near) and near.min() != near.max():
            labels[np.isin(labels, near)] = near.min()
    return labels


def _compare(percent: int, words: int):
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        family = mixed(frame["family"].to_numpy().astype(U))
        # the family's hash keeps sets of different families apart
        sets = [shingle_set(t, words) ^ f for t, f in zip(frame["text"], family)]
        keys = frame["set_key"].to_numpy()
        return pd.DataFrame({"a": keys, "b": keys[linked_sets(sets, percent)]})
    return compare


def _signature_families(signed: DataFrame) -> DataFrame:
    """(node, component) of the sets that share enough signatures to be compared."""
    by_set, by_signature = Window.partitionBy("set_key", "share"), Window.partitionBy("signature")
    rare_first = by_set.orderBy(F.desc("holders"), "signature")
    shared = (signed.where("doc IS NULL").select("signature", "set_key", "share").distinct()
              .withColumn("own", F.count("*").over(by_set)).where("own >= share")
              .withColumn("holders", F.count("*").over(by_signature)).where("holders > 1")
              .withColumn("rank", F.row_number().over(rare_first)).where("rank >= share")
              .withColumn("first", F.min("set_key").over(by_signature)))
    return connected_components(shared.select(F.col("set_key").alias("a"), F.col("first").alias("b")).distinct())


def _compared(members: DataFrame, compare) -> DataFrame:
    return members.groupBy("group").applyInPandas(compare, "a long, b long")


def _links(members: DataFrame, percent: int, words: int) -> DataFrame:
    """(node, component) of the sets in ``members`` (family, set_key, members, text) by true links.

    Families of at most ``BLOCK`` sets are compared whole, several to a task.  Larger ones
    are dealt into blocks that share some pivots.  What isn't linked to the family's
    largest component after that is compared with every block.
    """
    compare = _compare(percent, words)
    bundles = max(1, members.count() // (BLOCK // 2))
    blocks = F.ceil(F.col("members") / BLOCK)
    block = F.pmod(F.xxhash64("set_key"), blocks)
    small = members.where(F.col("members") <= BLOCK)
    found = _compared(small.withColumn("group", F.pmod(F.xxhash64("family"), F.lit(bundles))), compare)
    large = members.where(F.col("members") > BLOCK)
    if large.isEmpty():
        return found.withColumnsRenamed({"a": "node", "b": "component"})
    pivot = F.pmod(F.xxhash64("set_key", F.lit(1)), F.ceil(F.col("members") / PIVOTS)) == 0
    dealt = large.withColumn("block", F.explode(F.when(pivot, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(block))))
    first = checkpointed(_compared(dealt.withColumn("group", F.struct("family", "block")), compare))
    labels = checkpointed(connected_components(first))

    sizes = large.select("family", "set_key").join(labels, F.col("set_key") == F.col("node")).groupBy("family", "component").count()
    main = sizes.groupBy("family").agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("all"))
    open_ = main.select("family", F.col("main.component").alias("main"), (F.col("all") - F.col("main.count")).alias("outside")).where("outside > 0")
    rows = large.join(labels, large["set_key"] == labels["node"]).join(open_, "family")
    chunks = F.ceil(F.col("outside") / BLOCK)
    chunk = F.pmod(F.xxhash64("set_key", F.lit(2)), chunks)
    every = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    columns = ["family", "set_key", "text", "chunk", "block"]
    asked = rows.where("component <> main").withColumn("chunk", chunk).withColumn("block", F.explode(every(blocks))).select(columns)
    against = rows.withColumn("block", block).withColumn("chunk", F.explode(every(chunks))).select(columns)
    again = _compared(asked.union(against).dropDuplicates(["family", "set_key", "chunk", "block"])
                      .withColumn("group", F.struct("family", "chunk", "block")), compare)
    joined = connected_components(first.union(again))
    return found.withColumnsRenamed({"a": "node", "b": "component"}).unionByName(joined)


def _grouped(docs: DataFrame, id_col: str, text_col: str, percent: int, words: int) -> DataFrame:
    """(id, text_hash, size, component_id, rows, kept) for each row of ``docs``.

    ``rows`` counts the component's rows.  ``kept`` marks the row with its smallest id, and of
    those with the smallest hash; rows equal in both are all marked.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"))
    doc = T.StructType().add("id", keyed.schema["id"].dataType).add("text_hash", "long").add("size", "long")
    out = T.StructType().add("signature", "long").add("set_key", "long").add("share", "integer").add("doc", doc)
    by_signature = Window.partitionBy("signature")
    signed = stored(
        keyed.mapInArrow(_sign(percent, words, to_arrow_type(doc)), out)
             .withColumns({"first": F.min("set_key").over(by_signature), "last": F.max("set_key").over(by_signature)})
             .where("first <> last OR doc IS NOT NULL").drop("first", "last"), "signatures")
    rows = signed.where("doc IS NOT NULL").select("set_key", "doc.*")

    families = checkpointed(_signature_families(signed))
    sizes = families.groupBy("component").agg(F.count("*").alias("members"))
    chosen = checkpointed(
        rows.join(families, F.col("set_key") == F.col("node"))
            .groupBy("set_key", "component").agg(F.min(F.struct("id", "text_hash")).alias("doc"))
            .join(sizes, "component")
            .select("set_key", F.col("component").alias("family"), "members", "doc.*"))
    texts, _ = split_by_key(keyed, chosen, ["id", "text_hash"])
    members = stored(texts.join(chosen, same_row(texts, chosen, ["id", "text_hash"]))
                     .select("family", "set_key", "members", "text").dropDuplicates(["set_key"]), "members")
    links = checkpointed(_links(members, percent, words))

    labelled = checkpointed(rows.join(links, F.col("set_key") == F.col("node"), "left")
                            .select("id", "text_hash", "size", F.coalesce("component", "set_key").alias("component")))
    wordless = labelled.where("size = 0").withColumns({"component_id": F.col("id"), "rows": F.lit(1).cast("long"), "kept": F.lit(True)})
    worded = labelled.where("size > 0")
    first = F.min(F.struct(F.col("id").isNull(), "id", "text_hash"))
    groups = worded.groupBy("component").agg(F.min("id").alias("component_id"), F.count("*").alias("rows"), first.alias("first"))
    named = (join_groups(worded, groups, "component", "rows")
             .withColumn("kept", F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))))
    columns = ["id", "text_hash", "size", "component_id", "rows", "kept"]
    return named.select(columns).unionByName(wordless.select(columns))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, words: int = 5) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_hash``, ``n_shingles`` and ``component_id``.

    Two texts link when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest id that links reach.  Texts
    without words have no shingles and link with nothing, not even with each other.  Null
    ids only count where a component has no other.  An empty table gives an empty table.
    """
    return _grouped(docs, id_col, text_col, percent, words).select(
        F.col("id").alias(id_col), "text_hash", F.col("size").alias("n_shingles"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, words: int = 5) -> DataFrame:
    """``docs`` with one document of each component of near duplicates, all columns kept."""
    keyed, key = with_key(docs, id_col, text_col), ["id", "text_hash"]
    found = _grouped(docs, id_col, text_col, percent, words).where("rows > 1")
    copies = checkpointed(found.groupBy(key).agg(F.max("kept").alias("kept"), F.count("*").alias("times")).where("NOT kept OR times > 1"))
    rest, repeated = without(keyed, copies, key), copies.where("kept")
    if not repeated.isEmpty():
        near, _ = split_by_key(keyed, repeated, key)
        rest = rest.unionByName(near.join(repeated, same_row(near, repeated, key), "left_semi").dropDuplicates(key))
    return rest.select("doc.*")
