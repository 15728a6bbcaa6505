"""From raw documents to packed training sequences.

Each stage takes what the one before it kept; all but the last return the columns of
``documents``.  ``run`` writes every stage's result to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import without_contaminated
from quarry.llm.exact_dedup import without_exact_duplicates
from quarry.llm.ngram_join import without_near_duplicates
from quarry.llm.packing import pack
from quarry.llm.quality import quality_score
from quarry.llm.queries import ACCEPTED, SEQUENCE, quality_model, tokenizer_file
from quarry.tables import read_table, stored


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(quality_score(quality_model(spark, sf_dir), F.col("text")) >= ACCEPTED)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark passages."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, cut into sequences for training."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE)


STAGES = [
    ("quality", accept_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
