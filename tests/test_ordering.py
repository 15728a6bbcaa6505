from pyspark.sql import functions as F

from quarry.plans.ordering import with_place


def test_places_have_no_gaps_and_amounts_add_up(spark):
    rows = spark.range(5000).selectExpr("pmod(xxhash64(id), 700) AS n", "id").repartition(7)
    placed = with_place(rows, F.desc("n"), F.col("id"), amount="n").orderBy("place").collect()
    want = sorted(((r.n, r.id) for r in rows.collect()), key=lambda r: (-r[0], r[1]))
    assert [(r.n, r.id) for r in placed] == want
    assert [r.place for r in placed] == list(range(1, 5001))
    total = 0
    for r in placed:
        total += r.n
        assert r.up_to == total
    assert with_place(rows.where("n < 0"), F.col("n"), amount="n").count() == 0
