"""Lines, terms and numbers at the edges of what the parsers accept."""

import math
import random
import unicodedata

from pyspark.sql import functions as F

from quarry.functions.text import han_latin_terms
from quarry.operators import learners as L
from quarry.operators.tfidf import tfidf_weights
from quarry.sources.records import json_objects, parse_libsvm_lines, parse_ratings

NOT_ONE_OBJECT = ['{"id":1} {"id":2}', '{"id":3}{"id":4}', '{"id":5} junk }', '{"a":1},{"b":2}', '{"a":1}}', "{",
                  '{"v":1}],[{"v":2}', '{"a":1},"v2":{"b":2}', '[{"a":1}]', "7"]
ONE_OBJECT = [' {"a":1} ', '{"a":"}{"}', "{}", '{"a":"] , ["}']


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_a_line_must_be_exactly_one_json_object(spark):
    good, bad = json_objects(_lines(spark, NOT_ONE_OBJECT + ONE_OBJECT))
    assert sorted(r.value for r in good.collect()) == sorted(ONE_OBJECT)
    assert sorted(r.value for r in bad.collect()) == sorted(NOT_ONE_OBJECT)


def test_numbers_that_overflow_are_set_aside(spark):
    ratings = parse_ratings(_lines(spark, ["1,2,3.5", "1,2," + "9" * 45]))
    assert ratings.valid.count() == 1 and ratings.invalid.count() == 1
    samples = parse_libsvm_lines(_lines(spark, ["1 3:1", "1 3000000000:1", "1 2:" + "9" * 400, "9" * 400 + " 1:1"]))
    assert [r.indices for r in samples.valid.collect()] == [[2]] and samples.invalid.count() == 3


def _terms(text):
    def kind(c):
        name = unicodedata.name(c, "")
        return "han" if "CJK UNIFIED" in name else "latin" if "LATIN" in name or unicodedata.category(c) == "Nd" else ""
    runs, last = [], ""
    for c in text:
        if kind(c) and kind(c) == last:
            runs[-1] += c
        elif kind(c):
            runs.append(c)
        last = kind(c)
    return [t for r in runs for t in ([r[i:i + 2] for i in range(len(r) - 1)] if kind(r[0]) == "han" and len(r) > 1 else [r])]


def test_chinese_terms_go_by_code_point(spark):
    rng = random.Random(5)
    texts = ["𠀀𠀁𠀂", "𝟏𝟐x", "", "中", "中文 字x1，文𠀀"] + ["".join(rng.choice("中文字𠀀𠀁𝟏x1 ，é") for _ in range(rng.randrange(30))) for _ in range(300)]
    rows = _lines(spark, texts).select("value", han_latin_terms("value").alias("terms")).collect()
    assert all(r.terms == _terms(r.value) for r in rows)


def test_regression_takes_very_wide_sparse_rows(spark):
    rows = spark.createDataFrame([(float(i), [i % 7, 999_999], [1.0, i * 0.5]) for i in range(50)], "label double, i array<int>, v array<double>")
    model = L.elastic_net_fit(rows.select("label", L.sparse_vector("i", "v", 1_000_000).alias("features")))
    assert len(model.coefficients) == 1_000_000 and model.coefficients[999_999] > 0


def test_a_term_of_every_document_keeps_its_weights(spark):
    docs = spark.range(400).select("id", F.explode(F.array(F.lit("all"), F.concat(F.lit("t"), (F.col("id") % 200).cast("string")))).alias("term"))
    tf = docs.groupBy("id", "term").agg(F.count("*").alias("tf"))
    weights = {r.term: r.weight for r in tfidf_weights(tf, F.lit(400)).collect()}
    assert len(weights) == 201 and weights["all"] == 0 and abs(weights["t0"] - math.log(401 / 3)) < 1e-9
