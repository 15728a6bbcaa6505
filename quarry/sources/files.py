"""File sources: lines, whole files, JSON arrays and LIBSVM files read by Spark itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of the files matching ``path``."""
    return spark.read.text(path)


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, content): one row per file, the whole file as text.

    The file path comes from the hidden ``_metadata`` column, percent-decoded so
    that names with spaces, '+', '%' or Han characters come out as stored.  Spark's
    readers pass over empty files; they are added from the list of files.
    """
    def as_stored(name: Column) -> Column:
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("path")

    raw = spark.read.text(path, wholetext=True)
    filled = raw.select(as_stored(F.col("_metadata.file_path")), F.col("value").alias("content"))
    files = spark.read.format("binaryFile").load(path)
    # the list writes file:///a where the readers write file:/a
    listed = spark.createDataFrame([(name.replace(":///", ":/", 1),) for name in files.inputFiles()], "name string")
    empty = listed.select(as_stored(F.col("name"))).join(files.select(as_stored(F.col("_metadata.file_path"))), "path", "left_anti")
    return filled.unionByName(empty.withColumn("content", F.lit("")))


def scan_json_array(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Rows of JSON files each holding one top-level array (or object) spanning lines."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_fields(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The fields ``names`` of each element of JSON files that each hold one array over
    several lines, as variants, so that each value keeps the type it has in the file.

    Each value is a variant of its own, as one variant can't hold a large file.  The reader
    gives up on files with elements that aren't objects and returns their text; it is parsed
    again, and those elements have null fields.  What is no JSON array then is an error.
    """
    fields = spark.read.schema(", ".join(f"`{name}` variant" for name in names) + ", _text string")
    read = fields.options(multiLine=True, columnNameOfCorruptRecord="_text").json(path)
    elements = F.from_json(F.ltrim("_text", F.lit("\ufeff")), "array<variant>", {"mode": "FAILFAST"})
    again = F.transform(elements, lambda v: F.struct(*(F.variant_get(v, f"$['{name}']", "variant").alias(name) for name in names)))
    return read.select(F.inline(F.when(F.col("_text").isNull(), F.array(F.struct(*names))).otherwise(again)))


def scan_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """(label, features) from LIBSVM files; pass ``num_features`` so that separately
    read training and test files produce vectors of the same width."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)
