"""Jobs over explicit ratings given as ``user,item,rating`` lines (table ``rating_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import recommend as R
from quarry.sources.records import parse_ratings
from quarry.tables import read_table


def parsed_ratings(spark: SparkSession, base_dir: str):
    return parse_ratings(read_table(spark, base_dir, "rating_lines"))


def rating_lines_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, item, rating) of every valid line; ``invalid_rating_lines`` gives the rest."""
    return parsed_ratings(spark, base_dir).valid


def invalid_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """(value) of every rating line set aside; its row count is the number of invalid lines."""
    return parsed_ratings(spark, base_dir).invalid


def rating_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, item, rating, is_test) with the id rule choosing about one line in five."""
    valid = parsed_ratings(spark, base_dir).valid
    return valid.withColumn("is_test", R.key_rule_is_test(F.col("user"), F.col("item")))


def random_train_test_split(spark: SparkSession, base_dir: str, seed: int = 7,
                            test_share: float = 0.2) -> DataFrame:
    """(user, item, rating, is_test), seeded pseudo-random 80/20 split of valid lines."""
    valid = parsed_ratings(spark, base_dir).valid
    return valid.withColumn("is_test", R.seeded_random_is_test(
        F.concat_ws(",", F.col("user").cast("string"), F.col("item").cast("string"),
                    F.col("rating").cast("string")), seed, test_share))


def item_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, distinct users, mean and range of ratings per item."""
    return R.item_rating_stats(parsed_ratings(spark, base_dir).valid)


def item_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """(item, rank, neighbour, similarity, users): the ten items that the same users rate most alike."""
    return R.item_neighbours(parsed_ratings(spark, base_dir).valid)


def _als(spark: SparkSession, base_dir: str) -> R.AlsResult:
    split = rating_train_test_split(spark, base_dir)
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    return R.als_fit_predict(train, test)


def als_rating_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, item, rating, prediction) for held-out lines whose user and item were seen."""
    return _als(spark, base_dir).scored


def als_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: scored and dropped held-out lines, and the RMSE over the scored ones."""
    return R.held_out_error(_als(spark, base_dir).predicted)


def als_top10_items_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, rank, item, score): ten recommended items for each training user."""
    result = _als(spark, base_dir)
    return R.top_items_per_user(result.model, 10, result.offset)


def als_parameter_search(spark: SparkSession, base_dir: str, ranks: tuple[int, ...] = (5, 10),
                         reg_params: tuple[float, ...] = (0.01, 0.1, 0.3)) -> DataFrame:
    """The error of every rank and regularisation on validation ratings, and the best one's on test ratings.

    The id rule deals valid ratings into fifths: one for testing, one for validation.
    """
    valid = parsed_ratings(spark, base_dir).valid
    test = R.key_rule_is_test(F.col("user"), F.col("item"))
    validation = R.key_rule_is_test(F.col("user"), F.col("item"), part=1)
    return R.search_parameters(valid.where(~test & ~validation), valid.where(validation), valid.where(test), ranks, reg_params)


# --- SQL stating the same results (DuckDB) -------------------------------------------------

VALID_RATINGS_SQL = r"""
(SELECT CAST(u AS INTEGER) AS "user", CAST(i AS INTEGER) AS item, CAST(CAST(r AS DOUBLE) AS FLOAT) AS rating
 FROM (SELECT string_split(value, ',') AS f FROM rating_lines) t,
      LATERAL (SELECT f[1] AS u, f[2] AS i, trim(f[3]) AS r)
 WHERE len(f) = 3
   AND regexp_full_match(u, '[+-]?[0-9]+') AND regexp_full_match(i, '[+-]?[0-9]+')
   AND TRY_CAST(u AS HUGEINT) BETWEEN -2147483648 AND 2147483647
   AND TRY_CAST(i AS HUGEINT) BETWEEN -2147483648 AND 2147483647
   AND regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
"""

RATING_LINES_VALIDATE_SQL = f'SELECT "user", item, rating FROM {VALID_RATINGS_SQL}'

RATING_TRAIN_TEST_SPLIT_SQL = f"""
SELECT "user", item, rating, ((31 * "user"::BIGINT + 17 * item::BIGINT) % 5 + 5) % 5 = 0 AS is_test
FROM {VALID_RATINGS_SQL}
"""

ITEM_RATING_STATS_SQL = f"""
SELECT item, count(*)::BIGINT AS ratings, count(DISTINCT "user")::BIGINT AS users,
       avg(rating::DOUBLE) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM {VALID_RATINGS_SQL} GROUP BY item
"""

ITEM_NEIGHBOURS_SQL = f"""
WITH once AS (SELECT "user", item, avg(rating::VARCHAR::DOUBLE) AS value FROM {VALID_RATINGS_SQL} GROUP BY ALL),
rated AS (SELECT "user", item, round(value - avg(value) OVER (PARTITION BY "user"), 6) AS apart FROM once),
lengths AS (SELECT item, sqrt(sum(apart * apart)) AS length FROM rated GROUP BY item HAVING sum(apart * apart) > 0),
met AS (SELECT a.item, b.item AS neighbour, sum(a.apart * b.apart) AS product, count(*)::BIGINT AS users
        FROM rated a JOIN rated b ON a."user" = b."user" AND a.item <> b.item GROUP BY ALL HAVING count(*) >= 3),
pairs AS (SELECT met.item, neighbour, round(product / (l.length * m.length), 6) AS similarity, users
          FROM met JOIN lengths l ON l.item = met.item JOIN lengths m ON m.item = neighbour),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY similarity DESC, neighbour) AS rank FROM pairs WHERE similarity > 0)
SELECT item, rank::INTEGER AS rank, neighbour, similarity, users FROM ranked WHERE rank <= 10
"""

RATING_LINES_REJECTS_SQL = r"""
SELECT value FROM (SELECT value, string_split(value, ',') AS f FROM rating_lines) t
WHERE NOT coalesce(
  len(f) = 3
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
  AND TRY_CAST(f[2] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
  AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
"""
