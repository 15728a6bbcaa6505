import math

import pytest

from quarry.queries import ratings as Q
from tests.oracle import assert_same_rows

CASES = [
    (Q.rating_lines_validate, Q.RATING_LINES_VALIDATE_SQL),
    (Q.rating_train_test_split, Q.RATING_TRAIN_TEST_SPLIT_SQL),
    (Q.item_rating_stats, Q.ITEM_RATING_STATS_SQL),
    (Q.invalid_rating_lines, Q.RATING_LINES_REJECTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), base, sql)


def test_hand_written_rating_lines(spark):
    from quarry.sources.records import parse_ratings
    lines = spark.createDataFrame([(v,) for v in [
        "user,item,rating", "1,2,3.5", "1,2", "1,2,3,4", "", "1,,3.0", "u1,2,3.0", " 1,2,3.0",
        "1,2, 4.5 ", "1,2,NaN", "1,2,4", "2147483648,1,1.0", "-5,+7,0.0", "1,2,7.5", "3,4,1e3"]], "value string")
    parsed = parse_ratings(lines)
    got = sorted(tuple(r) for r in parsed.valid.collect())
    assert got == [(-5, 7, 0.0), (1, 2, 3.5), (1, 2, 4.0), (1, 2, 4.5), (1, 2, 7.5)]
    assert parsed.invalid.count() == 10


def test_random_split_is_seeded_and_near_80_20(spark, mid_dir):
    a = Q.random_train_test_split(spark, mid_dir, seed=3)
    b = Q.random_train_test_split(spark, mid_dir, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    share = sum(r.is_test for r in rows) / len(rows)
    assert len(rows) >= 9000 and abs(share - 0.2) < 0.015
    assert len(rows) == Q.rating_lines_validate(spark, mid_dir).count()


def test_als_beats_the_spread_of_ratings(spark):
    import os
    mid_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = Q.als_rating_predictions(spark, mid_dir).collect()
    assert scored
    ratings = [r.rating for r in scored]
    mean = sum(ratings) / len(ratings)
    sd = math.sqrt(sum((x - mean) ** 2 for x in ratings) / len(ratings))
    rmse = math.sqrt(sum((r.prediction - r.rating) ** 2 for r in scored) / len(scored))
    assert rmse < sd
    summary = Q.als_rmse(spark, mid_dir).collect()[0]
    split = Q.rating_train_test_split(spark, mid_dir)
    assert summary.scored + summary.dropped == split.where("is_test").count()
    assert abs(summary.rmse - rmse) < 1e-4


def test_top10_per_user(spark, small_dir):
    recs = Q.als_top10_items_per_user(spark, small_dir).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user, []).append((r.rank, r.score))
    train_users = {r.user for r in Q.rating_train_test_split(spark, small_dir).where("not is_test").collect()}
    assert set(by_user) == train_users
    for items in by_user.values():
        items.sort()
        assert [k for k, _ in items] == list(range(1, len(items) + 1)) and len(items) <= 10
        scores = [s for _, s in items]
        assert scores == sorted(scores, reverse=True)


def test_null_lines_are_set_aside(spark):
    from quarry.sources.records import parse_labeled_csv, parse_ratings
    ratings = parse_ratings(spark.createDataFrame([(None,), ("1,2,3.0",)], "value string"))
    assert ratings.valid.count() == 1 and ratings.invalid.count() == 1
    digits = parse_labeled_csv(spark.createDataFrame([("x", None)], "path string, value string"))
    assert digits.valid.count() == 0 and digits.invalid.count() == 1


def test_parameter_search_picks_the_lowest_error(spark, small_dir):
    from quarry.queries.ratings import als_parameter_search
    rows = als_parameter_search(spark, small_dir, ranks=(2,), reg_params=(0.01, 0.3)).collect()
    best = [r for r in rows if r.best]
    assert len(rows) == 2 and len(best) == 1 and best[0].rmse == min(r.rmse for r in rows)
    assert [r.test_rmse is not None for r in rows] == [r.best for r in rows]


def test_parameter_search_without_ratings(spark):
    from quarry.operators.recommend import search_parameters
    none = spark.createDataFrame([], "user int, item int, rating float")
    assert [tuple(r) for r in search_parameters(none, none, none, (5,), (0.1,)).collect()] == [(5, 0.1, 0, None, False, None)]
