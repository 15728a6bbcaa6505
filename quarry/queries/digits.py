"""Digit-image learners over labelled CSV lines (table ``digit_csv``: path, value).

A valid line holds exactly 785 finite numbers: the label, then 784 pixel values.
Training lines come from files under ``/train/``, test lines from ``/test/``.
"""

from __future__ import annotations

from pyspark.ml.stat import Summarizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import learners as L
from quarry.sources.records import parse_labeled_csv, split_name
from quarry.tables import read_table


def parsed_digits(spark: SparkSession, base_dir: str):
    return parse_labeled_csv(read_table(spark, base_dir, "digit_csv"))


def digit_csv_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, split, label, features) of every valid line."""
    valid = parsed_digits(spark, base_dir).valid
    return valid.select("path", split_name(F.col("path")).alias("split"), "label", "features")


def invalid_digit_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, value) of the lines set aside."""
    return parsed_digits(spark, base_dir).invalid


def _train_test(spark: SparkSession, base_dir: str):
    rows = digit_csv_validate(spark, base_dir)
    train = rows.where(F.col("split") == "train").select("label", "features")
    test = rows.where(F.col("split") == "test").select("label", "features")
    return train, test


def digit_naive_bayes_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, prediction) for every valid test line."""
    train, test = _train_test(spark, base_dir)
    return L.naive_bayes_predict(train, test)


def digit_naive_bayes_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, prediction, probability) for every valid test line, one probability per label."""
    return L.naive_bayes_classify(*_train_test(spark, base_dir))


def digit_naive_bayes_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """(tested, accuracy) of naive Bayes on the test lines."""
    return L.accuracy(digit_naive_bayes_predict(spark, base_dir))


def digit_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, prediction, lines) of naive Bayes on the test lines."""
    return L.confusion_counts(digit_naive_bayes_predict(spark, base_dir))


DIGIT_CLASSES = 10


def digit_tree_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, prediction, probability over the ten digits) from one classification tree."""
    train, test = _train_test(spark, base_dir)
    return L.tree_classifier(train, test, num_classes=DIGIT_CLASSES)


def digit_tree_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, prediction) from one regression tree treating the digit as a number."""
    train, test = _train_test(spark, base_dir)
    return L.tree_regressor(train, test)


def digit_forest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, prediction, probability over the ten digits) from a random forest."""
    train, test = _train_test(spark, base_dir)
    return L.forest_classifier(train, test, num_classes=DIGIT_CLASSES)


def digit_forest_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest regression fitted on the test lines and scored on those same lines;
    ``operators.learners.forest_regressor`` takes any training and scoring tables."""
    _, test = _train_test(spark, base_dir)
    return L.forest_regressor(test, test)


def digit_mean_image_per_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, lines, mean_pixels): average image per label over all valid lines.

    ``Summarizer`` is a vector aggregate with map-side partial sums, so each task
    ships one partial image per label.
    """
    rows = parsed_digits(spark, base_dir).valid.select("label", array_to_vector("features").alias("v"))
    means = rows.groupBy("label").agg(F.count(F.lit(1)).alias("lines"), Summarizer.mean(F.col("v")).alias("m"))
    return means.select("label", "lines", vector_to_array("m").alias("mean_pixels"))


# --- SQL stating the same results (DuckDB) -------------------------------------------------

_NUM = r"[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t]*"

VALID_DIGITS_SQL = rf"""
(SELECT path, CASE WHEN contains(path, '/train/') THEN 'train' WHEN contains(path, '/test/') THEN 'test' END AS split,
        list_transform(string_split(value, ','), lambda x: trim(x, ' ' || chr(9))::DOUBLE) AS nums
 FROM digit_csv WHERE regexp_full_match(value, '{_NUM}(,{_NUM}){{784}}'))
"""

DIGIT_CSV_VALIDATE_SQL = f"""
SELECT path, split, nums[1] AS label, nums[2:785] AS features FROM {VALID_DIGITS_SQL}
"""

# Closed form of multinomial naive Bayes with smoothing 1: for class c, score
# ln((n_c + 1) / (n + C)) + sum_j x_j ln((S_cj + 1) / (S_c + 784)); ties to the smaller label.
DIGIT_NAIVE_BAYES_PREDICT_SQL = f"""
WITH v AS ({DIGIT_CSV_VALIDATE_SQL}),
train AS (SELECT label, features FROM v WHERE split = 'train'),
test AS (SELECT row_number() OVER () AS rid, label, features FROM v WHERE split = 'test'),
n AS (SELECT count(*) AS n, count(DISTINCT label) AS c FROM train),
cls AS (SELECT label, count(*) AS nc FROM train GROUP BY label),
px AS (SELECT t.label, j.pos AS j, sum(t.features[j.pos]) AS s
       FROM train t, range(1, 785) j(pos) GROUP BY t.label, j.pos),
tot AS (SELECT label, sum(s) AS sc FROM px GROUP BY label),
logp AS (SELECT px.label, px.j, ln((px.s + 1) / (tot.sc + 784)) AS lt FROM px JOIN tot USING (label)),
scores AS (
  SELECT test.rid, test.label AS truth, cls.label AS c,
         ln((cls.nc + 1.0) / (n.n + n.c)) + sum(test.features[logp.j] * logp.lt) AS score
  FROM test CROSS JOIN cls CROSS JOIN n JOIN logp ON logp.label = cls.label
  GROUP BY test.rid, test.label, cls.label, cls.nc, n.n, n.c),
best AS (SELECT rid, truth, c, row_number() OVER (PARTITION BY rid ORDER BY score DESC, c) AS r FROM scores)
SELECT truth AS label, c AS prediction FROM best WHERE r = 1
"""

DIGIT_NAIVE_BAYES_ACCURACY_SQL = f"""
SELECT count(*)::BIGINT AS tested, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({DIGIT_NAIVE_BAYES_PREDICT_SQL})
"""

DIGIT_CONFUSION_MATRIX_SQL = f"""
SELECT label, prediction, count(*)::BIGINT AS lines FROM ({DIGIT_NAIVE_BAYES_PREDICT_SQL}) GROUP BY label, prediction
"""

DIGIT_MEAN_IMAGE_PER_LABEL_SQL = f"""
WITH v AS ({DIGIT_CSV_VALIDATE_SQL}),
px AS (SELECT v.label, j.pos, avg(v.features[j.pos]) AS m FROM v, range(1, 785) j(pos) GROUP BY v.label, j.pos)
SELECT label, (SELECT count(*) FROM v WHERE v.label = px.label)::BIGINT AS lines, list(m ORDER BY pos) AS mean_pixels
FROM px GROUP BY label
"""

DIGIT_CSV_REJECTS_SQL = rf"""
SELECT path, value FROM digit_csv WHERE NOT regexp_full_match(value, '{_NUM}(,{_NUM}){{784}}')
"""


def digit_tree_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """(tested, accuracy) of the classification tree on the test lines."""
    return L.accuracy(digit_tree_classifier(spark, base_dir))


def digit_forest_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """(tested, accuracy) of the random forest classifier on the test lines."""
    return L.accuracy(digit_forest_classifier(spark, base_dir))


def digit_tree_regressor_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """(tested, rmse, label_sd) of the regression tree on the test lines."""
    return L.regression_error(digit_tree_regressor(spark, base_dir))


def digit_forest_regressor_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """(tested, rmse, label_sd) of the forest regressor on the lines it was fitted on."""
    return L.regression_error(digit_forest_regressor(spark, base_dir))
