"""Items that the same users rate alike."""

import pytest

from quarry.operators import recommend
from quarry.operators.recommend import item_neighbours
from quarry.queries import ratings as Q
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_neighbours_match_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(Q.item_neighbours(spark, base), base, Q.ITEM_NEIGHBOURS_SQL)


def test_neighbours_by_hand(spark):
    # users 1 to 3 like items 1 and 2 and dislike 3 and 4; item 5 has two users only; user 9 rates all the same
    rows = [(u, i, r) for u in (1, 2, 3) for i, r in ((1, 5.0), (2, 5.0), (3, 1.0), (4, 1.0))]
    rows += [(1, 5, 3.0), (2, 5, 3.0), (9, 1, 2.0), (9, 3, 2.0), (1, 1, 5.0)]
    found = item_neighbours(spark.createDataFrame(rows, "user int, item int, rating float")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 2, 1.0, 3), (2, 1, 1, 1.0, 3), (3, 1, 4, 1.0, 3), (4, 1, 3, 1.0, 3)}
    none = spark.createDataFrame([], "user int, item int, rating float")
    assert item_neighbours(none).count() == 0


def test_many_tasks_share_the_meetings(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(recommend, "LISTED_ITEMS", 7)
    monkeypatch.setattr(recommend, "TASK_MEETINGS", 20_000)
    found = Q.item_neighbours(spark, mid_dir)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    assert_same_rows(found, mid_dir, Q.ITEM_NEIGHBOURS_SQL)
