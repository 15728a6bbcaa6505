"""Ready-made corpus jobs over a folder of tables: ``documents``, ``pages``, ``benchmark``, ``labels``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.alignment import align, with_link_counts
from quarry.llm.decontamination import contamination, is_contaminated
from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.ngram_join import near_duplicates
from quarry.llm.packing import pack, packed_tokens
from quarry.llm.pseudonyms import pseudonymise
from quarry.llm.quality import AdditiveModel, learn, quality_score
from quarry.llm.sharding import shard
from quarry.llm.token_counts import count_tokens
from quarry.llm.url_filter import judge_urls
from quarry.tables import read_table

SEQUENCE = 1024
TOKEN_LIMIT = 4096
ACCEPTED = 0.7
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), SEQUENCE)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host and path, the rule that fits it, and whether to crawl it."""
    return judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES, carry=("page_id",)).drop("url")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages of 13 words, and of which items."""
    found = contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    listed = F.concat_ws(",", F.sort_array(F.col("items").cast("array<string>")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    docs = read_table(spark, sf_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          count_tokens(spark, tokenizer_file("piece_bpe_32k.model"), F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A shard of 16 with nearly equal bytes and tokens, and a slot in it, for every document."""
    docs = read_table(spark, sf_dir, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    tokens = packed_tokens(spark, tokenizer_file("byte_bpe_50k.json"), F.col("text"))
    return (shard(docs, tokens, 16, carry=("text_crc32",))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
                    F.lit(None).cast("int").alias("grown_shard"), "tokens"))


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_model(spark: SparkSession, sf_dir: str) -> AdditiveModel:
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return learn(read_table(spark, sf_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The estimated quality of every document, 0 to 1, and whether it is accepted."""
    score = quality_score(quality_model(spark, sf_dir), F.col("text"))
    return (read_table(spark, sf_dir, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with pseudonyms for its personal data, and how many values were replaced.

    The key is the session's ``spark.quarry.pseudonymKey``; unset, each run draws its own
    and its pseudonyms can't be linked to those of other runs.
    """
    key = spark.conf.get("spark.quarry.pseudonymKey", None) or secrets.token_hex(16)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", pseudonymise(F.col("text"), key.encode()).alias("new"))
    return docs.select("doc_id", "new.text", "new.replaced")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    docs = read_table(spark, sf_dir, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_duplicates(docs, carry=("text_sha256",)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the smallest id among those that near-duplicate links reach."""
    return near_duplicates(read_table(spark, sf_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align on every document, and how usual their links are."""
    aligned = align(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
