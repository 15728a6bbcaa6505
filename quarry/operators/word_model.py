"""Words of a script without spaces, learned from the texts alone.

A unigram model gives each word a probability, and a run of characters the sum over all ways
to cut it into words.  Expectation-maximisation fits it: the lattice of a run's possible words
tells how often each is expected, the expected counts give the next probabilities.  A word
stays in the list while the text it saves pays for its own spelling.  A run is then cut the
most probable way (Viterbi).  Positions are worked on for all runs of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import HAN_OR_LATIN_RUN
from quarry.operators.tfidf import most_frequent_terms
from quarry.tables import stored

#: Bits that a character of the word list costs.
CHARACTER_BITS = 16
#: Bits of a character that the model hasn't seen.
UNSEEN_BITS = 40.0
#: Characters whose lattices a task holds at a time.
PART = 1_000_000


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def _keys(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` characters from each position on; characters past the end are 0."""
    padded, keys = np.append(codes, np.zeros(length, np.uint64)), np.zeros(len(codes), np.uint64)
    for k in range(length):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + padded[k:k + len(codes)] + np.uint64(1)
    return keys


class WordModel:
    """Words with the bits that each costs."""

    def __init__(self, words: list[str], counts: np.ndarray):
        self.longest = max(map(len, words), default=1)
        lengths = np.array([len(w) for w in words], np.int64)
        starts, codes = np.cumsum(lengths) - lengths, _codes("".join(words))
        keys = np.zeros(len(words), np.uint64)
        for n in range(1, self.longest + 1):
            keys[lengths == n] = _keys(codes, n)[starts[lengths == n]]
        order = np.argsort(keys)
        self.words, self.keys = [words[i] for i in order], keys[order]
        self.counts = np.maximum(np.asarray(counts, float)[order], 1e-3)
        self.bits = np.log2(self.counts.sum() / self.counts) if words else np.empty(0)

    def edges(self, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length the word at each position (-1: none) and minus its bits."""
        found = []
        for n in range(1, self.longest + 1):
            keys = _keys(codes, n)
            at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
            word = np.where(self.keys[at] == keys, at, -1) if len(self.keys) else np.full(len(codes), -1)
            found.append((word, np.where(word >= 0, -self.bits[word] if len(self.bits) else 0, -UNSEEN_BITS if n == 1 else -np.inf)))
        return found

    def worth_keeping(self) -> WordModel:
        """The model without the words that cost more bits to list than they save."""
        bits = dict(zip(self.words, self.bits))
        kept = []
        for word, count in zip(self.words, self.counts):
            parts = min((bits.get(word[:i], np.inf) + bits.get(word[i:], np.inf) for i in range(1, len(word))), default=np.inf)
            kept.append(len(word) == 1 or count * (parts - bits[word]) > CHARACTER_BITS * len(word))
        return WordModel([w for w, k in zip(self.words, kept) if k], self.counts[kept])


class Lattices:
    """The lattices of runs of characters: positions between characters, joined by words.

    Run ``i`` takes ``lengths[i] + 1`` positions from ``starts[i]`` on; longer runs come first
    in ``order``, so that those which reach a position are a prefix.
    """

    def __init__(self, codes: np.ndarray, at: np.ndarray, lengths: np.ndarray, model: WordModel):
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        inside = np.arange((lengths + 1).sum()) - np.repeat(self.starts, lengths + 1)
        self.source = np.repeat(at, lengths + 1) + inside
        ends = inside == np.repeat(lengths, lengths + 1)
        spaced = np.where(ends, 0, codes[np.minimum(self.source, len(codes) - 1)]).astype(np.uint64)
        self.lengths, self.edges, self.longest = lengths, model.edges(spaced), model.longest
        self.order = np.argsort(-lengths, kind="stable")
        # no word covers a run's end: its position holds no character
        self.edges = [(w, np.where(ends, -np.inf, s)) for w, s in self.edges]
        ranked = lengths[self.order]
        self.reaching = [int(n) for n in np.searchsorted(-ranked, -np.arange(ranked[0] + 2 if len(ranked) else 1), "right")]

    def _steps(self) -> Iterator[tuple[int, np.ndarray]]:
        for t in range(1, len(self.reaching) - 1):
            yield t, self.starts[self.order[:self.reaching[t]]] + t

    def expected(self, words: int) -> np.ndarray:
        """How often each of the model's words is expected over all ways to cut the runs."""
        size = len(self.source)
        before, after = np.full(size, -np.inf), np.full(size + self.longest, -np.inf)
        before[self.starts] = 0
        after[self.starts + self.lengths] = 0
        steps = list(self._steps())
        for t, here in steps:
            for n, (_, score) in enumerate(self.edges[:t], 1):
                before[here] = np.logaddexp2(before[here], before[here - n] + score[here - n])
        for t, end in reversed(steps):
            here = end - 1
            for n, (_, score) in enumerate(self.edges, 1):
                after[here] = np.logaddexp2(after[here], score[here] + after[here + n])
        total = np.repeat(after[self.starts], self.lengths + 1)
        counts = np.zeros(words)
        for n, (word, score) in enumerate(self.edges, 1):
            used = (word >= 0) & (score > -np.inf)
            share = np.exp2(before[used] + score[used] + after[np.flatnonzero(used) + n] - total[used])
            counts += np.bincount(word[used], share, minlength=words)
        return counts

    def word_starts(self) -> np.ndarray:
        """Where the words of the most probable cuts start, as indices of the given characters."""
        best, back = np.full(len(self.source), -np.inf), np.zeros(len(self.source), np.int64)
        best[self.starts] = 0
        for t, here in self._steps():
            for n, (_, score) in enumerate(self.edges[:t], 1):
                reached = best[here - n] + score[here - n]
                better = reached > best[here]
                best[here[better]], back[here[better]] = reached[better], n
        found, at = [], self.starts + self.lengths
        at = at[self.lengths > 0]
        while len(at):
            at = at - back[at]
            found.append(at)
            at = at[back[at] > 0]
        return self.source[np.concatenate(found)] if found else np.empty(0, np.int64)


def _parts(lengths: np.ndarray) -> Iterator[slice]:
    part = (np.cumsum(lengths) - lengths) // PART
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lengths)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield slice(start, end)


def learn_words(texts: DataFrame, text_col: str = "content", longest: int = 4, candidates: int = 200_000, rounds: int = 6) -> WordModel:
    """A model of the words in the runs of Han characters of all ``texts``.

    Candidates are single characters and the ``candidates`` most frequent of the longer
    strings, up to ``longest`` characters, that occur at least five times.  Their counts over
    all texts come to the driver, which bounds the model.  Texts without Han characters
    give an empty model.
    """
    runs = stored(texts.select(F.explode(F.regexp_extract_all(text_col, F.lit(r"\p{IsHan}+"), 0)).alias("run")), "runs")
    pieces = F.expr(f"explode(flatten(transform(sequence(1, {longest}), n -> CASE WHEN length(run) >= n THEN "
                    "transform(sequence(1, length(run) - n + 1), i -> substring(run, i, n)) ELSE array() END)))")
    counts = stored(runs.select(pieces.alias("term")).groupBy("term").agg(F.count("*").alias("total")).where("length(term) = 1 OR total >= 5"), "candidates")
    known = counts.where("length(term) = 1").union(most_frequent_terms(counts.where("length(term) > 1"), candidates)).toPandas()
    model = WordModel(known["term"].tolist(), known["total"].to_numpy())

    for step in range(rounds if len(known) else 0):
        shared = runs.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fitted = shared.value
            counts = np.zeros(len(fitted.words))
            for batch in batches:
                run = batch.column("run").cast(pa.string())
                lengths = pc.utf8_length(run).to_numpy().astype(np.int64)
                for part in _parts(lengths):
                    n = lengths[part]
                    codes = _codes("".join(run[part].to_pylist()))
                    counts += Lattices(codes, np.cumsum(n) - n, n, fitted).expected(len(counts))
            word = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(counts[word])], names=["word", "expected"])

        sums = runs.mapInArrow(expect, "word long, expected double").groupBy("word").agg(F.sum("expected").alias("expected")).toPandas()
        counts = np.zeros(len(model.words))
        counts[sums["word"]] = sums["expected"]
        model = WordModel(model.words, counts)
        if step:
            model = model.worth_keeping()
    return model


def cut_into_words(texts: DataFrame, model: WordModel, key_col: str = "path", text_col: str = "content") -> DataFrame:
    """(key, pos, word): the words of every text in order.

    Runs of Han characters are cut by ``model``; a run of Latin letters and digits is one word,
    and everything else only separates.  Null and wordless texts have no rows.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    runs = texts.select(F.col(key_col).alias("key"), F.regexp_extract_all(text_col, F.lit(HAN_OR_LATIN_RUN), 0).alias("runs")).where("size(runs) > 0")
    schema = runs.select("key", F.col("runs").alias("words")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("runs")
            run, sizes = lists.flatten().cast(pa.string()), pc.list_value_length(lists).to_numpy().astype(np.int64)
            text = "".join(run.to_pylist())
            codes, lengths = _codes(text), pc.utf8_length(run).to_numpy().astype(np.int64)
            at = np.cumsum(lengths) - lengths
            starts = np.zeros(len(codes) + 1, bool)
            starts[at], starts[-1] = True, True
            han = np.flatnonzero(pc.match_substring_regex(run, r"^\p{Han}").to_numpy(zero_copy_only=False))
            for part in _parts(lengths[han]):
                starts[Lattices(codes, at[han[part]], lengths[han[part]], shared.value).word_starts()] = True
            first = np.flatnonzero(starts)
            width = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
            cuts = np.concatenate([[0], np.cumsum(width)])[first].astype(np.int32)
            words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(text.encode()))
            text_ends = np.concatenate([at, [len(codes)]])[np.concatenate([[0], np.cumsum(sizes)])]
            offsets = pa.array(np.searchsorted(first, text_ends).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(offsets, words)], names=["key", "words"])

    return runs.mapInArrow(cut, schema).select(F.col("key").alias(key_col), F.posexplode("words").alias("pos", "word"))
