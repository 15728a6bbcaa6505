"""Periodic runs in word sequences: stretches that repeat themselves at least twice.

The suffixes of a text, sorted, fall into classes that share their first words.  Classes are
united in order of decreasing common length, as in Kruskal's algorithm, each class being an
ordered set of positions.  When two positions become neighbours in a class and are no further
apart than the words their suffixes share, the words from the first on repeat at that
distance.  Each maximal run with its smallest period shows up exactly once, at its start:
a position between the two would make the repeated words periodic themselves.

A run of ``shortest`` words holds positions that share half as many, so only classes united
above that length matter, and texts that never repeat so many words are passed over.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")


def repeats(words: np.ndarray, length: int) -> bool:
    """Whether some ``length`` consecutive numbers may occur twice; never false if they do."""
    size = len(words) - length + 1
    if size < 2:
        return False
    mixed = words.astype(np.uint64)
    hashes = np.zeros(size, np.uint64)
    for k in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + mixed[k:k + size]
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in order, and how many words each shares with the next.

    Suffixes are ranked by their first 1, 2, 4, ... words until all ranks differ; the ranks
    of each step then tell how far two suffixes agree.
    """
    n, span = len(words), 1
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        tail = np.full(n, -1)
        tail[:max(0, n - span)] = ranks[-1][span:]
        ranks.append(np.unique(ranks[-1] * (n + 1) + tail + 1, return_inverse=True)[1])
        span *= 2
    order = np.argsort(ranks[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for step in range(len(ranks) - 1, -1, -1):
        # beyond the end nothing agrees; ranks there would compare shorter stretches
        inside = np.maximum(left, right) + (1 << step) <= n
        same = inside.copy()
        same[inside] = ranks[step][left[inside]] == ranks[step][right[inside]]
        for moved in (left, right, shared):
            moved[same] += 1 << step
    return order, shared


def periodic_runs(words: Sequence[int], shortest: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of the maximal runs of ``words``, in order.

    A run has the smallest period that it repeats at, is at least two periods and at least
    ``shortest`` words long, and can't be extended by a neighbouring word.
    """
    words = np.asarray(words, np.int64)
    least = max(1, (shortest + 1) // 2)
    if not repeats(words, least):
        return []
    order, shared = suffixes(words)
    joins = np.flatnonzero(shared >= least)
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    values = words.tolist()
    # a class is a stretch of the sorted suffixes, found by either end
    class_from, class_to, found = {}, {}, []
    for at, common in zip(joins.tolist(), shared[joins].tolist()):
        left = class_to.pop(at, None) or (at, at, [int(order[at])])
        right = class_from.pop(at + 1, None) or (at + 1, at + 1, [int(order[at + 1])])
        few, many = sorted((left[2], right[2]), key=len)
        places = [bisect(many, p) for p in few]
        for i, (place, p) in enumerate(zip(places, few)):
            pairs = []
            if place and (not i or places[i - 1] < place):
                pairs.append((many[place - 1], p))
            if place < len(many) and (i + 1 == len(few) or places[i + 1] > place):
                pairs.append((p, many[place]))
            for start, again in pairs:
                period = again - start
                if period <= common and common + period >= shortest and (not start or values[start - 1] != values[again - 1]):
                    found.append((start, common + period, period))
        for place, p in zip(reversed(places), reversed(few)):
            many.insert(place, p)
        joined = (left[0], right[1], many)
        class_from[left[0]] = class_to[right[1]] = joined
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by spaces, without those that a run repeats after its first period."""
    if runs:
        dropped = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [w for w, gone in zip(words, np.cumsum(dropped).tolist()) if not gone]
    return b" ".join(words)


def with_runs(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shortest: int = 12) -> DataFrame:
    """Id, ``n_words``, periodic ``runs`` and ``collapsed`` text of every row of ``docs``.

    Words are what white space (space and the control characters 9 to 13) separates, compared
    exactly.  ``collapsed`` keeps one period of each run.  Null, empty and wordless texts
    have no runs and an empty ``collapsed``; repeated rows each give a row.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (T.StructType().add("id", docs.schema["id"].dataType).add("n_words", "long")
              .add("runs", T.ArrayType(RUN)).add("collapsed", "string"))
    types = [to_arrow_type(f.dataType) for f in schema]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts, runs, texts = [], [], []
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    words = (text or b"").split()
                    numbers: dict[bytes, int] = {}
                    found = periodic_runs([numbers.setdefault(w, len(numbers)) for w in words], shortest)
                    counts.append(len(words))
                    runs.append([dict(zip(RUN.names, run)) for run in found])
                    texts.append(collapsed(words, found))
                columns = [part.column("id").cast(types[0]), pa.array(counts, types[1]), pa.array(runs, types[2]),
                           pa.array(texts, pa.binary()).cast(types[3])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` its longest run, and hashes of all runs and of the collapsed text."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    ranked = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("early"), (-r["period"]).alias("short")))
    found = with_runs(docs).withColumn("longest", F.array_max(ranked))
    length, period = F.col("longest.length"), -F.col("longest.short")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.early")).alias("start"), length.alias("length"),
        period.alias("period"), F.expr("1000 * longest.length DIV -longest.short").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
