"""IDX files read in byte ranges, against reading them whole."""

import struct

from pyspark.sql import functions as F

from quarry.sources.idx import read_idx_pairs, read_idx_ranges, scan_idx_files
from quarry.sources.idx_ranges import IdxReader


def write_pair(folder, shard, n, image_head=None, label_bytes=None):
    """An image and a label file with made-up contents."""
    pixels = bytes((i * 7 + shard) % 256 for i in range(784 * n))
    labels = bytes(i % 10 for i in range(n)) if label_bytes is None else label_bytes
    (folder / f"train-images-{shard}.idx3-ubyte").write_bytes((image_head or struct.pack(">4I", 2051, n, 28, 28)) + pixels)
    (folder / f"train-labels-{shard}.idx1-ubyte").write_bytes(struct.pack(">2I", 2049, n) + labels)


def rows(images):
    found = images.select(F.substring_index("path", "/", -1), "image_index", "kind", "label", "pixel_bytes").collect()
    return sorted((*r[:4], bytes(r[4])) for r in found)


def test_ranges_give_the_same_images_and_problems(spark, tmp_path):
    write_pair(tmp_path, 0, 57)
    write_pair(tmp_path, 1, 0)
    write_pair(tmp_path, 2, 3, label_bytes=b"\1\2")
    write_pair(tmp_path, 3, 3, image_head=b"\0\0\x08\x03")
    write_pair(tmp_path, 4, 2, image_head=struct.pack(">4I", 2051, 2, 0, 28))
    write_pair(tmp_path, 5, 1)
    (tmp_path / "train-images-6.idx3-ubyte").write_bytes(b"")
    (tmp_path / "notes").write_bytes(b"no image file")

    whole = read_idx_pairs(scan_idx_files(spark, str(tmp_path)))
    want = rows(whole.images)
    assert len(want) == 58
    names = lambda problems: sorted((r.path.rsplit("/", 1)[-1], r.reason) for r in problems.collect())
    for size in (5000, 1 << 20):
        parts = read_idx_ranges(spark, str(tmp_path), size)
        assert rows(parts.images) == want
    # Spark's reader of whole files skips empty ones
    empty = ("train-images-6.idx3-ubyte", "image file has no label file")
    assert names(parts.problems) == sorted([*names(whole.problems), empty])


def test_several_tasks_share_a_file(spark, tmp_path):
    write_pair(tmp_path, 0, 100)
    read_idx_ranges(spark, str(tmp_path))
    source = spark.read.format("idx").option("path", str(tmp_path)).option("rangeBytes", 10_000).load()
    shares = [r["count"] for r in source.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 100 and len(shares) == 8 and max(shares) <= 13


def test_an_empty_folder_has_no_images(spark, tmp_path):
    found = read_idx_ranges(spark, str(tmp_path))
    assert found.images.count() == 0 and found.problems.count() == 0


def test_labels_come_in_short_batches(tmp_path):
    write_pair(tmp_path, 0, 12_000)
    reader = IdxReader(str(tmp_path), "labels", 1 << 20)
    batches = [batch for part in reader.partitions() for batch in reader.read(part)]
    assert max(b.num_rows for b in batches) <= 5000
    found = [(i, r) for b in batches for i, r in zip(b["image_index"].to_pylist(), b["record"].to_pylist())]
    assert found == [(i, bytes([i % 10])) for i in range(12_000)]
