"""IDX image and label files (the MNIST storage format) as tables.

Input: one row per file with ``path``, ``length`` and ``content`` bytes - the shape
of Spark's ``binaryFile`` source.  Files pair by folder, kind (``train``/``t10k``)
and shard number.  A pair is valid when both files exist, the image header is
2051, n, 28, 28 with exactly ``16 + 784 n`` bytes, and the label header is 2049, n
with exactly ``8 + n`` bytes.

Headers are read with binary column functions; each image becomes one row with its own
slice of the file's bytes.  Pixel bytes become integers in Arrow batches, with one numpy call
for many images instead of 784 lookups for each.

``read_idx_ranges`` reads files from storage in byte ranges instead, many tasks to a file.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from quarry.sources.idx_ranges import RANGE_BYTES, IdxSource

IMAGE_MAGIC, LABEL_MAGIC = 2051, 2049
ROWS = COLS = 28
IMAGE_BYTES = ROWS * COLS
#: Images whose pixels a Python worker holds as integers at a time.
HELD_IMAGES = 500
PAIR = ["folder", "kind", "shard"]
FILE_PATTERN = r"^(.*)/(train|t10k)-(images|labels)-([0-9]+)\.idx([13])-ubyte$"


class IdxImages(NamedTuple):
    images: DataFrame    # path, image_index, kind, label, pixel_bytes
    problems: DataFrame  # path, reason


def scan_idx_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, length, content) for every file matching ``path``."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "content")


def _u32(content: Column, offset: int) -> Column:
    """Big-endian unsigned 32-bit integer at 0-based ``offset``."""
    return F.conv(F.hex(F.substring(content, offset + 1, 4)), 16, 10).cast("bigint")


def byte_values(raw: pa.Array) -> pa.Array:
    """Lists of the unsigned values of an array of binaries, null where they are."""
    lengths = pc.fill_null(pc.binary_length(raw), 0).to_numpy()
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    values = np.frombuffer(b"".join(b for b in raw.to_pylist() if b), dtype=np.uint8).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values), mask=raw.is_null())


def _unsigned_byte(raw: Column) -> Column:
    """The value 0..255 of a one-byte binary."""
    return F.conv(F.hex(raw), 16, 10).cast("int")


def read_idx_pairs(files: DataFrame) -> IdxImages:
    """Validate pairs and cut valid ones into one row per image.

    Pairs are validated on their headers and lengths.  Each file is then cut where it is
    read, and images meet their labels by position, which moves every image once and
    deals those of one large file to all tasks.
    """
    named = _named(files)
    valid, problems = _checked(named)

    def cut(role: str, header: int, size: int) -> DataFrame:
        """One row for each ``size`` bytes after the header of the files with this role."""
        count = ((F.col("length") - header) / size).cast("int")
        return (named.where(F.col("role") == role).withColumn("_at", F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1))))
                .select(*PAIR, "path", F.col("_at").alias("image_index"),
                        F.substring(F.col("content"), F.col("_at") * size + header + 1, F.lit(size)).alias("record")))

    return IdxImages(_labelled(cut("images", 16, IMAGE_BYTES), cut("labels", 8, 1), valid), problems)


def read_idx_ranges(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> IdxImages:
    """As ``read_idx_pairs``, for files of any size; ``path`` is a folder or a pattern.

    Each task reads about ``range_bytes`` of a file; no file is held as one value.
    """
    spark.dataSource.register(IdxSource)
    source = spark.read.format("idx").option("path", path).option("rangeBytes", range_bytes)
    valid, problems = _checked(_named(source.option("part", "heads").load().withColumnRenamed("record", "content")))
    records = lambda role: _named(source.option("part", role).load()).select(*PAIR, "path", "image_index", "record")
    return IdxImages(_labelled(records("images"), records("labels"), valid), problems)


def _named(files: DataFrame) -> DataFrame:
    """``files`` with what their names say: folder, kind, role and shard, empty in other files."""
    return files.select("*", *(F.regexp_extract("path", FILE_PATTERN, i).alias(name)
                               for i, name in enumerate(["folder", "kind", "role", "shard"], 1)))


def _checked(named: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs whose headers and lengths are valid, and (path, reason) of all other files."""
    unnamed = named.where("role = ''").select("path", F.lit("name is not an IDX image or label file").alias("reason"))
    images, labels = named.where("role = 'images'"), named.where("role = 'labels'")

    headers = images.select(
        *PAIR, F.col("path").alias("image_path"), F.col("length").alias("image_length"),
        _u32(F.col("content"), 0).alias("image_magic"), _u32(F.col("content"), 4).alias("n_images"),
        _u32(F.col("content"), 8).alias("rows"), _u32(F.col("content"), 12).alias("cols")).join(labels.select(
            *PAIR, F.col("path").alias("label_path"), F.col("length").alias("label_length"),
            _u32(F.col("content"), 0).alias("label_magic"), _u32(F.col("content"), 4).alias("n_labels")), PAIR, "full_outer")
    reasons = {
        "image file has no label file": F.col("label_path").isNull(),
        "label file has no image file": F.col("image_path").isNull(),
        "image header magic is not 2051": ~F.col("image_magic").eqNullSafe(F.lit(IMAGE_MAGIC)),
        "image size is not 28 by 28": ~(F.col("rows").eqNullSafe(F.lit(ROWS)) & F.col("cols").eqNullSafe(F.lit(COLS))),
        "image file length disagrees with its count": F.col("image_length") != F.lit(16) + F.lit(IMAGE_BYTES) * F.col("n_images"),
        "label header magic is not 2049": ~F.col("label_magic").eqNullSafe(F.lit(LABEL_MAGIC)),
        "label file length disagrees with its count": ~F.col("label_length").eqNullSafe(F.lit(8) + F.col("n_labels")),
        "image and label counts differ": F.col("n_images") != F.col("n_labels")}
    checked = headers.withColumn("reason", F.coalesce(*(F.when(wrong, F.lit(reason)) for reason, wrong in reasons.items())))
    bad = checked.where("reason IS NOT NULL")
    problems = (bad.select(F.explode(F.array("image_path", "label_path")).alias("path"), "reason").where("path IS NOT NULL")
                .unionByName(unnamed))

    return checked.where("reason IS NULL").select(*PAIR).distinct(), problems


def _labelled(images: DataFrame, labels: DataFrame, valid: DataFrame) -> DataFrame:
    """The images of valid pairs, each with the label at its position."""
    labels = labels.withColumnRenamed("record", "label_byte").join(valid, PAIR, "left_semi").drop("path")
    # a merge join, as a broadcast of the labels would leave all images of a file in one task
    table = images.withColumnRenamed("record", "pixel_bytes").join(labels.hint("merge"), [*PAIR, "image_index"])
    return table.select("path", "image_index", "kind", _unsigned_byte(F.col("label_byte")).alias("label"), "pixel_bytes")


def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``pixel_bytes`` as ``pixels``, a few images at a time, so that a worker's memory stays small."""
    for batch in batches:
        others = [name for name in batch.schema.names if name != "pixel_bytes"]
        for at in range(0, batch.num_rows, HELD_IMAGES):
            part = batch.slice(at, HELD_IMAGES)
            yield pa.RecordBatch.from_arrays([*map(part.column, others), byte_values(part.column("pixel_bytes"))], [*others, "pixels"])


def with_pixels(images: DataFrame) -> DataFrame:
    """Replace ``pixel_bytes`` by ``pixels``: 784 ints 0..255, row-major."""
    others = [field for field in images.schema if field.name != "pixel_bytes"]
    return images.mapInArrow(decoded, StructType(others).add("pixels", ArrayType(IntegerType())))
