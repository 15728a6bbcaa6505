"""Rating splits, per-item statistics and alternating-least-squares recommendations."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.plans.ranking import top_k_per_group
from quarry.tables import stored


#: About the number of items in a list, where a user has more.
LISTED_ITEMS = 500
#: Pairs of a user's items, in either order, that one task goes through.
TASK_MEETINGS = 8_000_000


def key_rule_is_test(user: Column, item: Column, buckets: int = 5, part: int = 0) -> Column:
    """Deterministic split on the ids: ``(31 * user + 17 * item) mod buckets == part`` is test.

    Arithmetic is in 64 bits, so 32-bit ids cannot overflow; every line of one
    (user, item) pair lands on the same side.
    """
    mixed = F.lit(31) * user.cast("bigint") + F.lit(17) * item.cast("bigint")
    return F.pmod(mixed, F.lit(buckets)) == part


def seeded_random_is_test(row_key: Column, seed: int, test_share: float = 0.2) -> Column:
    """Pseudo-random side per row from a seeded 64-bit hash of the row's text.

    Unlike ``rand()``, the draw does not depend on how the input is partitioned, so a
    retried or re-read task reproduces the same split.
    """
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), row_key), F.lit(scale))
    return draw < F.lit(int(round(test_share * scale)))


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """(item, ratings, users, mean_rating, min_rating, max_rating) per rated item."""
    return ratings.groupBy("item").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user").alias("users"),
        F.avg("rating").cast("double").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"))


class AlsResult(NamedTuple):
    model: ALSModel
    offset: float         # training mean added back to every factor-model score
    predicted: DataFrame  # every test row, prediction NaN for an unseen user or item
    scored: DataFrame     # test rows whose user and item were both seen in training
    dropped: DataFrame    # test rows with an unseen user or item


def als_fit_predict(train: DataFrame, test: DataFrame, rank: int = 10, reg_param: float = 0.01,
                    max_iter: int = 10, user_blocks: int = 10, item_blocks: int = 10,
                    seed: int = 1) -> AlsResult:
    """Explicit-feedback ALS on ``train``; score ``test``.

    The factors are fitted to ratings centred on the training mean, which is added
    back to every score.  With a small ``reg_param`` and sparse users or items, an
    uncentred factorisation has to carry the mean in its factors and overshoots on
    held-out pairs; centring leaves the factors to model tastes only.

    Unseen users or items get NaN from the model (cold-start strategy ``nan``), which
    separates scored from dropped rows in one pass over the predictions.
    """
    offset = float(train.select(F.avg(F.col("rating").cast("double"))).first()[0] or 0.0)
    als = ALS(rank=rank, regParam=reg_param, maxIter=max_iter, numUserBlocks=user_blocks,
              numItemBlocks=item_blocks, implicitPrefs=False, userCol="user", itemCol="item",
              ratingCol="residual", coldStartStrategy="nan", seed=seed)
    model = als.fit(train.select("user", "item", (F.col("rating") - F.lit(offset)).alias("residual")))
    predicted = model.transform(test).withColumn(
        "prediction", (F.col("prediction") + F.lit(offset)).cast("float"))
    unseen = F.isnan("prediction")
    scored = predicted.where(~unseen).select("user", "item", "rating", "prediction")
    dropped = predicted.where(unseen).select("user", "item", "rating")
    return AlsResult(model, offset, predicted, scored, dropped)


def search_parameters(train: DataFrame, validation: DataFrame, test: DataFrame, ranks: tuple[int, ...],
                      reg_params: tuple[float, ...]) -> DataFrame:
    """One row per candidate: (rank, reg_param, scored, rmse, best, test_rmse).

    Each candidate is fitted on ``train`` and measured on the ``validation`` rows whose
    user and item it knows.  The best one is fitted again on both and measured on
    ``test``.  Without rows to score there is no error and no best candidate.
    """
    def error(known: DataFrame, asked: DataFrame, rank: int, reg_param: float) -> tuple[int, float | None]:
        if known.isEmpty():
            return 0, None
        found = held_out_error(als_fit_predict(known, asked, rank, reg_param).predicted).first()
        return found["scored"], found["rmse"]

    train, validation = train.persist(), validation.persist()
    tried = {(rank, reg): error(train, validation, rank, reg) for rank in ranks for reg in reg_params}
    measured = [c for c in tried if tried[c][1] is not None]
    best = min(measured, key=lambda c: tried[c][1]) if measured else None
    final = error(train.unionByName(validation), test, *best)[1] if best else None
    train.unpersist()
    validation.unpersist()
    rows = [(*c, *found, c == best, final if c == best else None) for c, found in tried.items()]
    return train.sparkSession.createDataFrame(rows, "rank int, reg_param double, scored long, rmse double, best boolean, test_rmse double")


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> Column:
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return F.sqrt(F.avg(err * err))


def held_out_error(predicted: DataFrame) -> DataFrame:
    """(scored, dropped, rmse) in one pass over the predictions: rows with a NaN
    prediction (unseen user or item) are counted as dropped and left out of the error."""
    seen = ~F.isnan("prediction")
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    return predicted.agg(
        F.count(F.when(seen, F.lit(1))).alias("scored"),
        F.count(F.when(~seen, F.lit(1))).alias("dropped"),
        F.sqrt(F.avg(F.when(seen, err * err))).alias("rmse"))


def top_items_per_user(model: ALSModel, k: int = 10, offset: float = 0.0) -> DataFrame:
    """(user, rank, item, score): each training user's k highest predicted items.

    MLlib scores users against items block by block and keeps a top-k per block,
    so no user-item matrix is ever materialised.
    """
    recs = model.recommendForAllUsers(k)
    exploded = recs.select("user", F.posexplode("recommendations").alias("pos", "rec"))
    return exploded.select("user", (F.col("pos") + 1).cast("int").alias("rank"),
                           F.col("rec.item").alias("item"),
                           (F.col("rec.rating") + F.lit(offset)).cast("float").alias("score"))


def item_neighbours(ratings: DataFrame, k: int = 10, min_users: int = 3) -> DataFrame:
    """(item, rank, neighbour, similarity, users): for each item the ``k`` that the same users rate most alike.

    A rating counts by how far it lies from its user's mean; repeated ratings of an item are
    averaged first.  Similarity is the cosine of two items' deviations, over all users of each.
    Pairs need ``min_users`` users in common and a similarity above 0.

    Two items meet in each user that rated both, and such meetings are summed in the tasks
    that find them.  So the work grows with the squares of the users' numbers of items, while
    what is shuffled grows with the pairs of items; popular items cost no more than others.
    Users' items are dealt out in short lists, to as many tasks as the meetings need for their
    sums to stay in memory; a user with very many items has many lists.
    """
    # a float's text is the decimal number that was written, which its widening to a double isn't
    value = F.avg(F.col("rating").cast("string").cast("double")).alias("value")
    mean = F.avg("value").over(Window.partitionBy("user"))
    rated = stored(ratings.groupBy("user", "item").agg(value).select("user", "item", F.round(F.col("value") - mean, 6).alias("apart")), "deviations")
    lengths = (rated.groupBy("item").agg(F.sqrt(F.sum(F.col("apart") * F.col("apart"))).alias("length"), F.count("*").alias("users"))
               .where((F.col("users") >= min_users) & (F.col("length") > 0)).select("item", "length"))
    shares = (rated.join(lengths, "item").select("user", "item", (F.col("apart") / F.col("length")).alias("share"))
              .withColumn("rated", F.count("*").over(Window.partitionBy("user"))))
    part = F.pmod(F.xxhash64("item"), F.ceil(F.col("rated") / LISTED_ITEMS)).alias("part")
    lists = stored(shares.groupBy("user", "rated", part).agg(F.collect_list(F.struct("item", "share")).alias("items")), "item-lists")

    meetings = lists.agg(F.sum(F.size("items") * F.col("rated"))).first()[0] or 0
    beside = (lists.select("user", "part", "items").join(lists.select("user", F.col("part").alias("other_part"), F.col("items").alias("others")), "user")
              .repartition(meetings // TASK_MEETINGS + 1, "user", "part", "other_part"))
    met = (beside.select(F.explode("items").alias("one"), "others").select("one", F.explode("others").alias("two")).where("one.item < two.item")
           .select("one.item", F.col("one.share").alias("share"), F.col("two.item").alias("other"), F.col("two.share").alias("other_share")))
    pairs = (met.groupBy("item", "other").agg(F.round(F.sum(F.col("share") * F.col("other_share")), 6).alias("similarity"), F.count("*").alias("users"))
             .where((F.col("users") >= min_users) & (F.col("similarity") > 0)))
    both = F.explode(F.array(F.struct(F.col("item"), F.col("other").alias("neighbour")), F.struct(F.col("other").alias("item"), F.col("item").alias("neighbour"))))
    sides = pairs.select(both.alias("pair"), "similarity", "users").select("pair.*", "similarity", "users")
    return (top_k_per_group(sides, ["item"], [F.desc("similarity"), F.col("neighbour")], k)
            .select("item", F.col("rank").cast("int").alias("rank"), "neighbour", "similarity", "users"))
