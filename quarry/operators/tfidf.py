"""TF-IDF as rows: term counts, document frequencies, weights and top-k keywords.

Weights follow ``tf * ln((N + 1) / (df + 1))`` without normalisation, so a term in
every document weighs 0 and is kept.

Plan shape: per-document term counts are one aggregate (partial + final), stored so that
the documents are cut into terms once; document frequencies are a second aggregate over
those counts; the weight is an equi-join on the term.  Terms in very many documents would
each fill a task there; there are few of them, so theirs is a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.ml.feature import HashingTF

from quarry.plans.ranking import top_k_per_group
from quarry.tables import stored

#: A term is common if one document in so many has it, and at least so many documents.
COMMON_SHARE = 100
COMMON_DOCUMENTS = 200_000


def term_frequencies(doc_terms: DataFrame, doc_cols: list[str], term_col: str = "term",
                     tf_col: str = "tf") -> DataFrame:
    """(doc, term, tf) from one row per term occurrence."""
    return doc_terms.groupBy(*doc_cols, term_col).agg(F.count(F.lit(1)).alias(tf_col))


def exploded_terms(docs: DataFrame, doc_cols: list[str], terms: Column, term_col: str = "term") -> DataFrame:
    return docs.select(*doc_cols, F.explode(terms).alias(term_col))


def document_frequencies(tf: DataFrame, term_col: str = "term", df_col: str = "df",
                         tf_col: str = "tf") -> DataFrame:
    """(term, df): number of documents whose tf for the term is above zero."""
    return tf.groupBy(term_col).agg(F.count(F.when(F.col(tf_col) > 0, F.lit(1))).alias(df_col))


def idf(df_col: Column, n_docs: Column) -> Column:
    return F.ln((n_docs + F.lit(1)) / (df_col + F.lit(1)))


def is_common(df_col: Column, n_docs: Column) -> Column:
    """Whether a term's rows would burden one task.

    A document's distinct terms, a hundred times over, bound the number of such terms, and
    a corpus of fewer documents than ``COMMON_DOCUMENTS`` has none.
    """
    return (df_col * COMMON_SHARE >= n_docs) & (df_col >= COMMON_DOCUMENTS)


def tfidf_weights(tf: DataFrame, n_docs: Column, term_col: str = "term", tf_col: str = "tf",
                  weight_col: str = "weight", round_to: int | None = None) -> DataFrame:
    """tf rows joined to their document frequency, with the weight added."""
    tf = stored(tf, "term-counts")
    dfs = document_frequencies(tf, term_col, tf_col=tf_col)
    weight = F.col(tf_col) * idf(F.col("df"), n_docs)
    if round_to is not None:
        weight = F.round(weight, round_to)
    common = F.broadcast(dfs.where(is_common(F.col("df"), n_docs)))
    # a task holds one short row for each of its terms, instead of sorting all its counts
    others = dfs.where(~is_common(F.col("df"), n_docs)).hint("shuffle_hash")
    rest = tf.join(common.select(term_col), term_col, "left_anti").join(others, term_col)
    joined = tf.join(common, term_col).unionByName(rest)
    return joined.withColumn(weight_col, weight.cast("double")).drop("df")


def top_terms(weights: DataFrame, doc_cols: list[str], k: int = 10, term_col: str = "term",
              weight_col: str = "weight") -> DataFrame:
    """Each document's k heaviest terms, ties broken by term (code point order)."""
    ranked = top_k_per_group(weights, doc_cols, [F.col(weight_col).desc(), F.col(term_col)], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def _entries(docs: DataFrame, doc_cols: list[str], vector_col: str, key_col: str, value_col: str) -> DataFrame:
    """A row for each entry of a sparse vector."""
    vector = F.unwrap_udt(F.col(vector_col))
    pairs = docs.select(*doc_cols, F.explode(F.arrays_zip(vector["indices"].alias("k"), vector["values"].alias("v"))).alias("p"))
    return pairs.select(*doc_cols, F.col("p.k").alias(key_col), F.col("p.v").alias(value_col))


def hashed_term_frequencies(docs: DataFrame, doc_cols: list[str], terms: Column,
                            num_buckets: int, bucket_col: str = "bucket",
                            tf_col: str = "tf") -> DataFrame:
    """(doc, bucket, tf): terms hashed by MurmurHash3 (x86, 32-bit, seed 42) of their
    UTF-8 bytes into ``num_buckets`` buckets; colliding terms add up.

    The hashing is MLlib's ``HashingTF``, applied per document without a shuffle.  The rows
    are stored, so that each document is hashed once however often they are read.
    """
    hasher = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_buckets)
    hashed = hasher.transform(docs.select(*doc_cols, terms.alias("_terms")))
    return stored(_entries(hashed, doc_cols, "_tf", bucket_col, tf_col), "hashed-terms")


def vector_tfidf_top_terms(docs: DataFrame, doc_col: str, terms_col: str, k: int = 10,
                           vocab_size: int = 262_144, round_to: int = 6) -> DataFrame:
    """(doc, rank, term, weight) through MLlib vectors: ``CountVectorizer`` learns a
    vocabulary of at most ``vocab_size`` terms, ``IDF`` weights the counts, and the
    vector indices are turned back into terms by joining a (index, term) table.

    The vocabulary is at most ``vocab_size`` entries - a bound set before the job
    runs - so that table is broadcast.  Terms outside the vocabulary are dropped,
    which is the difference from the row form when the vocabulary is capped.
    """
    from pyspark.ml.feature import IDF, CountVectorizer
    from quarry.session import checkpoint_root
    spark = docs.sparkSession
    checkpoint_root(spark)
    # Fitting the vocabulary, fitting the IDF and scoring each read the documents;
    # a reliable checkpoint computes them once and cuts the lineage.
    docs = docs.select(doc_col, terms_col).checkpoint(eager=True)
    cv = CountVectorizer(inputCol=terms_col, outputCol="_counts", vocabSize=vocab_size).fit(docs)
    counted = cv.transform(docs.select(doc_col, terms_col))
    weighted = IDF(inputCol="_counts", outputCol="_weights").fit(counted).transform(counted)
    pairs = _entries(weighted, [doc_col], "_weights", "at", "w")
    vocabulary = spark.createDataFrame(list(enumerate(cv.vocabulary)), "index int, term string")
    named = pairs.join(F.broadcast(vocabulary), pairs["at"] == vocabulary["index"]).select(
        doc_col, "term", F.round("w", round_to).alias("weight"))
    return top_terms(named, [doc_col], k).select(doc_col, "rank", "term", "weight")


def any_n_rows(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df``, chosen without moving rows to one task.

    The rows are checkpointed (so partition contents are fixed, also after a lost
    executor), counted per partition, and rows are kept while their position -
    the partition's offset plus the row's place in it - is below ``n``.
    """
    from quarry.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint(eager=True).withColumn("_row_id", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_row_id"), 33)
    sizes = sorted(tuple(r) for r in fixed.groupBy(part.alias("_part")).count().collect())
    offsets, start = [], 0
    for p, count in sizes:
        if start >= n:
            break
        offsets.append((int(p), start))
        start += count
    if not offsets:
        return df.limit(0)
    table = df.sparkSession.createDataFrame(offsets, "_part long, _offset long")
    position = F.col("_offset") + (F.col("_row_id") - F.shiftleft(F.col("_part"), 33))
    kept = fixed.withColumn("_part", part).join(F.broadcast(table), "_part").where(position < n)
    return kept.drop("_part", "_offset", "_row_id")


def most_frequent_terms(totals: DataFrame, cap: int, term_col: str = "term",
                        total_col: str = "total") -> DataFrame:
    """The ``cap`` rows with the largest totals (all rows if there are fewer).

    The cut is found from the histogram of totals - one row per distinct total, of
    which at most ``cap`` are needed - so only that histogram is sorted into one
    task.  Rows above the cut are kept by a filter; rows tied at the cut fill the
    remaining places (which of them is unspecified).
    """
    hist = totals.groupBy(total_col).agg(F.count(F.lit(1)).alias("_n"))
    top = hist.orderBy(F.col(total_col).desc()).limit(cap).collect()
    covered = 0
    for row in top:
        if covered + row["_n"] >= cap:
            cut, need = row[total_col], cap - covered
            above = totals.where(F.col(total_col) > cut)
            tied = any_n_rows(totals.where(F.col(total_col) == cut), need)
            return above.unionByName(tied)
        covered += row["_n"]
    return totals
