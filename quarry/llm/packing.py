"""Packing documents into fixed-length token sequences: concatenate and cut.

The first pass tokenises each document once and notes how many tokens precede it in its
input partition.  Prefix sums over the partitions' totals, one row each, turn that into
offsets in the concatenation of all documents.  The second pass cuts every document where
windows of that concatenation end; a document that crosses such a boundary gives one piece
for each side.  No document is shuffled, and only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.word_tokens import ByteLevelBpe, Words, gathered
from quarry.tables import stored


@lru_cache(2)
def byte_level_bpe(tokenizer_json: str) -> ByteLevelBpe:
    return ByteLevelBpe(tokenizer_json)


def token_ids(tokenizer: ByteLevelBpe, texts: pa.StringArray, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 500 texts at a time: their places in ``texts``, their numbers of tokens and all ids.

    Each distinct word of ``texts`` is encoded once.
    """
    words = Words(texts, tokenizer.special)
    ids, lengths = tokenizer.encode(words)
    ids, lengths = np.append(ids, np.uint32(end_id)), np.append(lengths, 1)
    starts, end = np.cumsum(lengths) - lengths, len(lengths) - 1
    for at in range(0, len(texts), 500):
        cuts = words.starts[at:at + 501]
        index = np.insert(words.index[cuts[0]:cuts[-1]], cuts[1:] - cuts[0], end)
        tokens = np.add.reduceat(lengths[index], cuts[:-1] - cuts[0] + np.arange(len(cuts) - 1))
        yield words.order[at:at + 500], tokens, gathered(ids, starts[index], lengths[index])


def _tokenised(tokenizer, end_id: int, id_type: pa.DataType):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, before = byte_level_bpe(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch.column("id").cast(id_type)
            for order, tokens, ids in token_ids(bpe, batch.column("text").cast(pa.string()).fill_null(""), end_id):
                ends = np.cumsum(tokens)
                cuts = np.concatenate([[0], 4 * ends]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(order)), pa.array(np.full(len(order), part, np.int32)), pa.array(before + ends - tokens), pa.array(tokens),
                     pa.BinaryArray.from_buffers(pa.binary(), len(order), [None, pa.py_buffer(cuts), pa.py_buffer(ids.astype("<u4"))])],
                    names=["id", "part", "before", "tokens", "ids"])
                before += int(ends[-1])
    return tokenise


def packed_tokens(spark: SparkSession, tokenizer_file: str, text: Column) -> Column:
    """The number of tokens that ``pack`` makes of ``text``, with the one that closes it."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = byte_level_bpe(tokenizer.value)
        for texts in batches:
            words = Words(texts.cast(pa.string()), bpe.special)
            up_to = np.append(0, np.cumsum(bpe.encode(words)[1][words.index]))[words.starts]
            counts = np.empty(len(texts), np.int64)
            counts[words.order] = np.diff(up_to) + 1
            yield pa.array(counts)

    return count(F.coalesce(text, F.lit("")))


def pack(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all ``docs`` in sequences of ``length`` tokens.

    Each piece has the document's id, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  ``end_id`` closes every document, so a null or empty text
    is one token.  Repeated rows are packed as often as they come.  ``tokenizer_file`` is a
    byte-level BPE in the JSON format of the tokenizers library, read on the driver.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (T.StructType().add("id", docs.schema["id"].dataType).add("part", "integer").add("before", "long")
              .add("tokens", "long").add("ids", "binary"))
    tokenised = stored(docs.mapInArrow(_tokenised(tokenizer, end_id, to_arrow_type(schema["id"].dataType)), schema), "tokens")

    # one row for each partition of the input
    totals = tokenised.groupBy("part").agg(F.sum("tokens").alias("total"))
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    at = F.col("base") + F.col("before")
    last = F.floor((at + F.col("tokens") - 1) / length)

    def piece(sequence):
        start = F.greatest(sequence * length, at) - at
        size = F.least((sequence + 1) * length, at + F.col("tokens")) - at - start
        return F.struct(start.alias("start"), size.alias("length"),
                        F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
                        F.col("tokens").alias("doc_tokens"), sequence.alias("sequence_id"),
                        (at + start - sequence * length).alias("offset"))

    pieces = F.transform(F.sequence(F.floor(at / length), last), piece)
    return (tokenised.join(F.broadcast(bases), "part")
            .select(F.col("id").alias(id_col), F.explode(pieces).alias("piece")).select(id_col, "piece.*"))
