"""Image jobs over IDX shards (table ``idx_shards``: path, length, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import images as I
from quarry.sources.idx import read_idx_pairs, read_idx_ranges, with_pixels
from quarry.tables import read_table


def _idx(spark: SparkSession, base_dir: str):
    return read_idx_pairs(read_table(spark, base_dir, "idx_shards"))


def idx_image_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, image_index, kind, label, pixels) for every image of a valid pair."""
    return with_pixels(_idx(spark, base_dir).images).select("path", "image_index", "kind", "label", "pixels")


def idx_problems(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, reason) for every file that is not part of a valid pair."""
    return _idx(spark, base_dir).problems


def idx_to_labeled_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, image_index, line): label then 784 pixels as one CSV line per image."""
    table = idx_image_table(spark, base_dir)
    return table.select("path", "image_index", I.labeled_csv_line(F.col("label"), F.col("pixels")).alias("line"))


def idx_files_image_table(spark: SparkSession, folder: str) -> DataFrame:
    """(path, image_index, kind, label, pixels) from the IDX files under ``folder``, however large."""
    return with_pixels(read_idx_ranges(spark, folder).images).select("path", "image_index", "kind", "label", "pixels")


def idx_to_csv_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Convert the IDX files that ``input_path`` names into headerless CSV text at ``output_path``;
    returns the problem report."""
    result = read_idx_ranges(spark, input_path)
    lines = with_pixels(result.images).select(I.labeled_csv_line(F.col("label"), F.col("pixels")).alias("line"))
    I.write_csv_lines(lines, output_path)
    return result.problems


def digit_png_render(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path, image_index, label, png) for every image, drawn blue on black."""
    table = idx_image_table(spark, base_dir)
    return I.render_png(table).select("path", "image_index", "label", "png")
