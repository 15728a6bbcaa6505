"""URL filtering: allow and block rules, and boosted trees for the URLs that no rule names.

The trees see lexical features only: lengths, depth, digit ratio, character entropy,
parameter counts, and how often other labelled URLs with the same host suffix, or the same
first step of the path, are blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import checkpointed

#: Labelled URLs that the trees are trained on: those with the smallest hashes.
SAMPLE = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits a host, its parents and a path."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return reduce(lambda rest, r: F.when(fits(r), F.lit(r)).otherwise(rest), reversed(ordered), F.lit(None).cast("string"))


def _count(text: Column, part: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))).cast("double")


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))
    return {"url_length": size, "host_length": F.length(host).cast("double"), "path_length": F.length(path).cast("double"),
            "depth": _count(path, "/"), "labels": _count(host, "."), "hyphens": _count(host, "-"), "entropy": entropy,
            "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
            "parameters": _count(url, "="), "query": F.contains(url, F.lit("?")).cast("double")}


def shared_parts(url: Column) -> dict[str, Column]:
    """What a URL may have in common with others: host suffixes of one and two names, and the first step of the path."""
    return {"_suffix": F.substring_index(host(url), ".", -1), "_site": F.substring_index(host(url), ".", -2),
            "_step": F.regexp_extract(path(url), "^/([^/]*)", 1)}


def judge_urls(urls: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The ``carry`` columns and ``url`` of each row with ``host``, ``path``, ``rule`` and ``verdict``.

    ``labelled`` (url, blocked 0 or 1) trains the trees; without it, the URLs that a rule
    names do.  If all labels agree, so do the verdicts; without labels they are ``allow``.
    A null URL or one without ``://`` has an empty host and path and is judged like others.
    Repeated rows are judged alike.
    """
    parts = urls.select(*carry, "url").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule")) if rules else F.lit(None).cast("string")
    if labelled is None:
        labelled = parts.where("rule IS NOT NULL").select("url", (by_rule == "block").cast("double").alias("blocked"))
    sample = checkpointed(labelled.where("url IS NOT NULL AND blocked IS NOT NULL").groupBy("url").agg(F.max("blocked").cast("double").alias("blocked"))
              .orderBy(F.xxhash64("url"), "url").limit(SAMPLE))
    kinds = [r.blocked for r in sample.select("blocked").distinct().collect()]
    if len(kinds) < 2:
        learned = F.lit("block" if kinds == [1.0] else "allow")
        return parts.withColumn("verdict", F.coalesce(by_rule, learned))

    base = sample.agg(F.avg("blocked")).first()[0]
    parts_of = shared_parts(F.col("url"))
    # one half gives the rates and the other trains the trees, so that no rate holds a row's own label
    for_rates = F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2)) == 0
    training = sample.where(~for_rates)
    if training.select("blocked").distinct().count() < 2:
        training = sample
    # at most one row for each sampled URL
    seen = {name: F.broadcast(sample.where(for_rates).groupBy(part.alias(name)).agg(F.sum("blocked").alias(f"{name}_sum"), F.count("*").alias(f"{name}_n")))
            for name, part in parts_of.items()}

    def featured(table: DataFrame) -> DataFrame:
        text = F.coalesce("url", F.lit(""))
        features = lexical_features(text, host(F.col("url")), path(F.col("url")))
        for name, part in parts_of.items():
            table = (table.withColumn(name, part).join(seen[name], name, "left")
                     .withColumn(f"{name}_rate", (F.coalesce(f"{name}_sum", F.lit(0.0)) + base) / (F.coalesce(f"{name}_n", F.lit(0)) + 1)))
        rated = table.withColumns({f"_{name}": value for name, value in features.items()})
        return VectorAssembler(inputCols=[*(f"{name}_rate" for name in parts_of), *(f"_{name}" for name in features)], outputCol="_features").transform(rated)

    trees = GBTClassifier(featuresCol="_features", labelCol="blocked", predictionCol="_blocked", maxIter=10, maxDepth=3, seed=1)
    model = trees.fit(featured(training))
    judged = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return model.transform(featured(parts)).select(*carry, "url", "host", "path", "rule", F.coalesce(by_rule, judged).alias("verdict"))
