import math

import pytest

from quarry.queries import digits as Q
from tests.oracle import assert_same_rows

CASES = [
    (Q.digit_csv_validate, Q.DIGIT_CSV_VALIDATE_SQL),
    (Q.digit_naive_bayes_predict, Q.DIGIT_NAIVE_BAYES_PREDICT_SQL),
    (Q.digit_naive_bayes_accuracy, Q.DIGIT_NAIVE_BAYES_ACCURACY_SQL),
    (Q.digit_confusion_matrix, Q.DIGIT_CONFUSION_MATRIX_SQL),
    (Q.digit_mean_image_per_label, Q.DIGIT_MEAN_IMAGE_PER_LABEL_SQL),
    (Q.invalid_digit_lines, Q.DIGIT_CSV_REJECTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), base, sql)


def test_hand_written_lines(spark):
    from quarry.sources.records import parse_labeled_csv
    good = "3," + ",".join(["0"] * 783 + ["256"])
    spaced = " 1 , 2.5," + ",".join(["0"] * 783)
    rows = [("a/train/x.csv", good), ("a/test/y.csv", spaced), ("a/train/x.csv", ""),
            ("a/train/x.csv", good[:-4]), ("a/train/x.csv", good + ",1"), ("a/train/x.csv", good.replace("256", "x")),
            ("a/train/x.csv", good.replace("256", ""))]
    rows += [("a/train/x.csv", good.replace("256", bad)) for bad in ["1.2.3", ".", "+", "-", "1e5", "NaN", "9" * 400]]
    rows += [("a/train/x.csv", good.replace("256", fine)) for fine in ["1.", ".5", "-0", "+7"]]
    parsed = parse_labeled_csv(spark.createDataFrame(rows, "path string, value string"))
    valid = parsed.valid.collect()
    assert sorted(r.label for r in valid) == [1.0, 3.0, 3.0, 3.0, 3.0, 3.0]
    assert sorted(r.features[-1] for r in valid if r.label == 3.0) == [-0.0, 0.5, 1.0, 7.0, 256.0]
    assert all(len(r.features) == 784 for r in valid)
    assert parsed.invalid.count() == 12


def _accuracy(rows):
    return sum(r.label == r.prediction for r in rows) / len(rows)


def _rmse_ratio(rows):
    labels = [r.label for r in rows]
    mean = sum(labels) / len(labels)
    sd = math.sqrt(sum((x - mean) ** 2 for x in labels) / len(labels))
    rmse = math.sqrt(sum((r.prediction - r.label) ** 2 for r in rows) / len(rows))
    return rmse / sd


def test_classifiers_learn(spark, mid_dir):
    tree = Q.digit_tree_classifier(spark, mid_dir).collect()
    forest = Q.digit_forest_classifier(spark, mid_dir).collect()
    assert _accuracy(tree) >= 0.5 and _accuracy(forest) >= 0.6
    for rows in (tree, forest):
        assert all(len(r.probability) == 10 and abs(sum(r.probability) - 1) < 1e-6 for r in rows)


def test_regressors_learn(spark):
    import os
    big_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert _rmse_ratio(Q.digit_tree_regressor(spark, big_dir).collect()) < 0.8
    assert _rmse_ratio(Q.digit_forest_regressor(spark, big_dir).collect()) < 0.7


def test_evaluation_rows_agree_with_predictions(spark, mid_dir):
    acc = Q.digit_tree_accuracy(spark, mid_dir).first()
    assert acc.tested == len(Q.digit_tree_classifier(spark, mid_dir).collect())
    assert abs(acc.accuracy - _accuracy(Q.digit_tree_classifier(spark, mid_dir).collect())) < 1e-12
    err = Q.digit_forest_regressor_rmse(spark, mid_dir).first()
    assert abs(err.rmse / err.label_sd - _rmse_ratio(Q.digit_forest_regressor(spark, mid_dir).collect())) < 1e-9


def test_probabilities_cover_all_classes_when_one_is_missing(spark):
    from quarry.operators.learners import tree_classifier
    rows = [(float(i % 9), [float(i % 9), float((i * 7) % 5)]) for i in range(90)]
    train = spark.createDataFrame(rows, "label double, features array<double>")
    out = tree_classifier(train, train, num_classes=10).collect()
    assert all(len(r.probability) == 10 and r.probability[9] == 0.0 for r in out)


def test_naive_bayes_accepts_negative_values_and_breaks_ties_low(spark):
    import math
    from quarry.operators.learners import naive_bayes_predict
    train = spark.createDataFrame([(0.0, [3.0, 0.0]), (0.0, [2.0, 1.0]), (2.0, [0.0, 4.0])],
                                  "label double, features array<double>")
    test = spark.createDataFrame([(0.0, [1.0, -0.5]), (2.0, [0.0, 0.0])], "label double, features array<double>")
    got = dict(enumerate(r.prediction for r in naive_bayes_predict(train, test).orderBy("label").collect()))

    def score(prior_n, sums, x):
        total = sum(sums)
        return math.log((prior_n + 1) / (3 + 2)) + sum(v * math.log((s + 1) / (total + 2)) for v, s in zip(x, sums))
    want0 = 0.0 if score(2, [5, 1], [1, -0.5]) >= score(1, [0, 4], [1, -0.5]) else 2.0
    assert got[0] == want0
    # an all-zero line scores by the priors only: class 0 has two lines, class 2 one
    assert got[1] == 0.0


def test_forests_learn_the_same_however_the_rows_are_stored(spark, mid_dir):
    from quarry.operators.learners import forest_classifier, tree_regressor
    from quarry.sources.records import parse_labeled_csv
    from quarry.tables import read_table
    rows = parse_labeled_csv(read_table(spark, mid_dir, "digit_csv")).valid.select("label", "features")
    for learner in (lambda train: forest_classifier(train, rows, trees=5), lambda train: tree_regressor(train, rows)):
        results = [sorted(map(str, learner(rows.repartition(n)).select("label", "prediction").collect())) for n in (2, 8)]
        assert results[0] == results[1]
