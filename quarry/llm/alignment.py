"""Aligning the tokens of two tokenizers on the same texts by interval coalescing.

All tokens of both tokenizers are intervals of bytes.  Sorted by start, a new group begins
wherever a token starts at or after the largest end so far; a group holds the smallest runs
of tokens that cover the same bytes.  Within a group each token links to the tokens of the
other side that it overlaps.

Both tokenizers start a new token at a space, so no group crosses one: the distinct words of
a batch are aligned once, laid end to end, and a text is put together from its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.word_tokens import ByteLevelBpe, Words, gathered, parts
from quarry.tables import stored

#: Pairs of ids whose counts are broadcast, about 100 MB; more are joined by shuffling.
BROADCAST_PAIRS = 4_000_000
#: Bytes of text whose distinct words are aligned at a time.
PART = 6_000_000
LINK = T.StructType().add("a", "integer").add("b", "integer").add("times", "integer")


class WordPieces:
    """A SentencePiece model: ids of words, to which it adds the space before them."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.bytes_of = np.array([len(b) for b in self.bytes], np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.library.encode(words, num_threads=1)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int64, lengths.sum()), lengths

    def spell(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether each word's pieces, joined, are the word led by a space."""
        pieces = list(map(self.bytes.__getitem__, ids.tolist()))
        if b"".join(pieces) == "".join(" " + w for w in words).encode():
            ends = np.cumsum([len(w.encode()) + 1 for w in words])
            if np.array_equal(np.append(0, np.cumsum(self.bytes_of[ids]))[np.cumsum(lengths)], ends):
                return np.ones(len(words), bool)
        ends = np.cumsum(lengths)
        return np.array([b"".join(pieces[e - n:e]) == (" " + w).encode() for w, e, n in zip(words, ends, lengths)], bool)


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two ways to cut the same bytes, given the pieces' sizes.

    Returns each A and each B piece's group, and the links as indices of A and B pieces.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_starts, b_starts = a_ends - a_sizes, b_ends - b_sizes
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.append(-1, reached[:-1])[:len(order)] <= starts[order]) - 1
    first = np.searchsorted(b_ends, a_starts, "right")
    partners = np.searchsorted(b_starts, a_ends, "left") - first
    return (group[:len(a_sizes)], group[len(a_sizes):], np.repeat(np.arange(len(a_sizes)), partners),
            gathered(np.arange(len(b_sizes)), first, partners))


class AlignedWords:
    """The alignment of distinct words: token counts, groups as text, and links."""

    def __init__(self, words: Words, bpe: ByteLevelBpe, pieces: WordPieces):
        strings = words.spaced.to_pylist() + [w[1:] for w in words.alone.to_pylist()]
        a, a_lengths = bpe.encode(words)
        b, b_lengths = pieces.encode(strings)
        # a text that starts with its first word has an empty string before the first space
        empty = np.append(np.zeros(len(words.spaced), bool), np.array([not w for w in words.alone.to_pylist()], bool))
        self.spelt = pieces.spell(strings, b, b_lengths) | empty
        used = self.spelt & ~empty
        a, b = a[np.repeat(used, a_lengths)].astype(np.int64), b[np.repeat(used, b_lengths)]
        self.n_a, self.n_b = np.where(used, a_lengths, 0), np.where(used, b_lengths, 0)
        a_group, b_group, a_link, b_link = coalesce(bpe.bytes_of[a], pieces.bytes_of[b])
        word_of_a = np.repeat(np.arange(len(strings)), self.n_a)

        group, side = np.concatenate([a_group, b_group]), np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, group))
        group, side = group[order], side[order]
        last = np.append(group[1:] != group[:-1], True)[:len(group)]
        turns = np.append(side[1:] != side[:-1], True)[:len(group)]
        marks = pa.array([",", "|", ";"]).take(pa.array(np.where(last, 2, np.where(turns, 1, 0))))
        tokens = pc.binary_join_element_wise(pa.array(np.concatenate([a, b])[order]).cast(pa.string()), marks, "")
        cuts = np.append(0, np.cumsum(self.n_a + self.n_b)).astype(np.int32)
        self.groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), tokens), "")
        self.n_groups = np.bincount(word_of_a[np.flatnonzero(np.diff(a_group, prepend=-1))], minlength=len(strings))

        self.pairs, self.links = np.unique(a[a_link] << 32 | b[b_link], return_inverse=True)
        self.n_links = np.bincount(word_of_a[a_link], minlength=len(strings))


def _aligned(words: Words, table: AlignedWords, doc_ids: pa.Array) -> Iterator[pa.RecordBatch]:
    link_starts = np.cumsum(table.n_links) - table.n_links
    for at in range(0, len(doc_ids), 500):
        cuts = words.starts[at:at + 501]
        index, cuts = words.index[cuts[0]:cuts[-1]], cuts - cuts[0]
        docs = len(cuts) - 1
        spelt = np.logical_and.reduceat(table.spelt[index], cuts[:-1])
        total = lambda per_word: pa.array(np.where(spelt, np.add.reduceat(per_word[index], cuts[:-1]), 0))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), table.groups.take(pa.array(index))), "")
        groups = pc.if_else(pa.array(spelt), pc.utf8_rtrim(joined, ";"), "")

        of_doc = np.repeat(np.arange(docs), np.diff(cuts))
        lengths = np.where(spelt[of_doc], table.n_links[index], 0)
        links = gathered(table.links, link_starts[index], lengths)
        found, times = np.unique(np.repeat(of_doc, lengths) * max(1, len(table.pairs)) + links, return_counts=True)
        doc, pair = np.divmod(found, max(1, len(table.pairs)))
        pair = table.pairs[pair]
        rows = pa.StructArray.from_arrays([pa.array((pair >> 32).astype(np.int32)), pa.array((pair & 0xFFFFFFFF).astype(np.int32)), pa.array(times.astype(np.int32))],
                                          fields=list(to_arrow_type(LINK)))
        offsets = np.searchsorted(doc, np.arange(docs + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(words.order[at:at + 500])), total(table.n_a), total(table.n_b), total(table.n_groups), total(table.n_links),
             groups, pa.ListArray.from_arrays(pa.array(offsets), rows)],
            names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])


@lru_cache(2)
def _tokenizers(bpe_json: str, model: bytes) -> tuple[ByteLevelBpe, WordPieces]:
    return ByteLevelBpe(bpe_json, special=False), WordPieces(model)


def align(docs: DataFrame, bpe_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The alignment of a byte-level BPE (A) and a SentencePiece model (B) on every text.

    Each row of ``docs`` gives its id, the numbers of tokens ``n_a`` and ``n_b``, of
    ``n_groups`` and ``n_links``, the ``groups`` as ``a1,a2|b1;a3|b2,b3`` and the distinct
    ``links`` with how often each occurs.  Both read the text led by a space.  Null and empty texts, and those that
    a tokenizer alters so that its tokens don't spell them, have no tokens.
    The tokenizer files are read on the driver.
    """
    with open(bpe_file, encoding="utf-8") as bpe, open(model_file, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((bpe.read(), model.read()))
    docs = docs.select(F.col(id_col).alias("id"), F.concat(F.lit(" "), F.when(F.col(text_col) != "", F.col(text_col))).alias("text"))
    schema = (T.StructType().add("id", docs.schema["id"].dataType).add("n_a", "long").add("n_b", "long").add("n_groups", "long")
              .add("n_links", "long").add("groups", "string").add("links", T.ArrayType(LINK)))
    id_type = to_arrow_type(schema["id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, pieces = _tokenizers(*files.value)
        for batch in batches:
            for part in parts(batch, "text", PART):
                words = Words(part.column("text").cast(pa.string()).fill_null(""), bpe.special)
                yield from _aligned(words, AlignedWords(words, bpe, pieces), part.column("id").cast(id_type))

    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    A pair of ids counts once for each row that links it.  ``n_best`` is how many of a row's
    links have the highest count that their A id has with any B id; ``count_sum`` adds up
    the counts of all its links.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counted = stored(links.groupBy("a", "b").agg(F.count("*").alias("docs")), "pair-counts")
    best = counted.groupBy("a").agg(F.max("docs").alias("best"))
    pairs = counted.join(best, "a").select("a", "b", "docs", (F.col("docs") == F.col("best")).alias("is_best"))
    if counted.count() <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    sums = links.join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("docs") * F.col("times")).alias("count_sum"))
    return (rows.drop("links").join(sums, "row", "left").drop("row")
            .withColumns({"n_best": F.coalesce("n_best", F.lit(0)), "count_sum": F.coalesce("count_sum", F.lit(0))}))
