"""Finding, for each small set, the others that share most items with it.

A set of at most ten items has at most 1,023 non-empty subsets.  Every subset keeps the
``k + 1`` smallest names among the sets that contain it, and each set draws its candidates from
its own subsets.  Take all items that two sets share: unless one is among the names that this
subset keeps, ``k`` others share at least as much and come before it.  So the result is exact,
and an item that a third of all sets share costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.plans.ordering import with_place
from quarry.plans.ranking import top_k_per_group
from quarry.tables import stored

MOST_ITEMS = 10


def subsets(items: Column) -> Column:
    """All non-empty subsets of an array of distinct texts, as two hashes and a size."""
    joined = lambda s, item: F.struct(s["a"].bitwiseXOR(F.xxhash64(item)).alias("a"),
                                      s["b"].bitwiseXOR(F.xxhash64(F.lit("b"), item)).alias("b"), (s["size"] + 1).alias("size"))
    none = F.expr("array(named_struct('a', 0L, 'b', 0L, 'size', 0))")
    found = F.aggregate(items, none, lambda known, item: F.concat(known, F.transform(known, lambda s: joined(s, item))))
    return F.filter(found, lambda s: s["size"] > 0)


def most_shared(members: DataFrame, k: int = 5, name_col: str = "name", item_col: str = "item") -> DataFrame:
    """(name, rank, other, shared): for each name the ``k`` others with most common items.

    ``members`` has a row for each name and item, at most ten items to a name; a name with
    more raises an error.  Repeated rows and nulls don't count.  Ties go to the smaller
    name; names that share nothing with any other have no rows.
    """
    members = stored(members.select(F.col(name_col).alias("name"), F.col(item_col).alias("item")).dropna().distinct(), "members")
    # an item of one name only can't be shared; both sides are stored, so that joining a hot item can be split
    shared = stored(members.groupBy("item").count().where("count > 1").select("item"), "shared-items")
    sets = members.join(shared, "item").groupBy("name").agg(F.collect_list("item").alias("items"))
    numbered = stored(with_place(sets, F.col("name")), "numbered")
    few = F.when(F.size("items") <= MOST_ITEMS, F.col("items")).otherwise(F.raise_error(F.lit(f"a name has more than {MOST_ITEMS} items")))
    held = stored(numbered.select("place", F.explode(subsets(few)).alias("s")).select("place", "s.*"), "subsets")

    key = ["a", "b", "size"]
    first = top_k_per_group(held, key, [F.col("place")], k + 1)
    first = stored(first.groupBy(*key).agg(F.collect_list("place").alias("others")).where("size(others) > 1"), "first-names")
    pairs = (held.join(first, key).select("place", "size", F.explode("others").alias("other")).where("other <> place")
             .groupBy("place", "other").agg(F.max("size").alias("shared")))
    ranked = top_k_per_group(pairs, ["place"], [F.desc("shared"), F.col("other")], k)
    names = numbered.select("place", "name")
    return (ranked.join(names, "place").join(names.toDF("other", "other_name"), "other")
            .select("name", F.col("rank").cast("int").alias("rank"), F.col("other_name").alias("other"), "shared"))
