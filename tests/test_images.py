import struct

import duckdb

from quarry.operators.images import decode_png, encode_png
from quarry.queries import images as Q


def _idx_files(base):
    return duckdb.sql(f"SELECT path, length, content FROM read_parquet('{base}/idx_shards.parquet')").fetchall()


def _expected(base):
    files = {p: bytes(c) for p, _, c in _idx_files(base)}
    out = {}
    for p, data in files.items():
        if "-images-" not in p:
            continue
        lp = p.replace("-images-", "-labels-").replace("idx3", "idx1")
        if lp not in files:
            continue
        lab = files[lp]
        magic, n, r, c = struct.unpack(">IIII", data[:16])
        lmagic, ln = struct.unpack(">II", lab[:8])
        if (magic, r, c) != (2051, 28, 28) or len(data) != 16 + 784 * n or lmagic != 2049 or ln != n or len(lab) != 8 + n:
            continue
        for i in range(n):
            out[(p, i)] = (lab[8 + i], list(data[16 + 784 * i:16 + 784 * (i + 1)]))
    return out


def test_idx_table_matches_bytes(spark, mid_dir):
    want = _expected(mid_dir)
    got = {(r.path, r.image_index): (r.label, list(r.pixels)) for r in Q.idx_image_table(spark, mid_dir).collect()}
    assert want and got == want
    problems = Q.idx_problems(spark, mid_dir).collect()
    paths = {p for p, _, _ in _idx_files(mid_dir)}
    used = {p for p, _ in want} | {p.replace("-images-", "-labels-").replace("idx3", "idx1") for p, _ in want}
    assert {r.path for r in problems} == paths - used


def test_csv_lines_round_trip(spark, small_dir):
    from quarry.sources.records import parse_labeled_csv
    lines = Q.idx_to_labeled_csv(spark, small_dir)
    want = _expected(small_dir)
    rows = lines.collect()
    assert len(rows) == len(want)
    for r in rows:
        label, px = want[(r.path, r.image_index)]
        assert r.line == ",".join(map(str, [label] + px))
    parsed = parse_labeled_csv(lines.select("path", F_col_line()), value_col="value")
    assert parsed.invalid.count() == 0 and parsed.valid.count() == len(rows)


def F_col_line():
    from pyspark.sql import functions as F
    return F.col("line").alias("value")


def test_png_pixels_read_back(spark, small_dir):
    want = _expected(small_dir)
    for r in Q.digit_png_render(spark, small_dir).collect():
        w, h, colour, rows = decode_png(bytes(r.png))
        assert (w, h, colour) == (28, 28, 2)
        px = want[(r.path, r.image_index)][1]
        for y in range(28):
            row = rows[y]
            assert all(row[3 * x] == 0 and row[3 * x + 1] == 0 and row[3 * x + 2] == px[28 * y + x] for x in range(28))


def test_png_of_asymmetric_image():
    px = [0] * 784
    px[5] = 200
    px[28 * 3] = 255
    w, h, colour, rows = decode_png(encode_png(px))
    assert rows[0][3 * 5 + 2] == 200 and rows[3][2] == 255 and rows[0][2] == 0


def test_png_decoded_by_spark_image_source(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F
    from quarry.operators.images import render_png
    table = Q.idx_image_table(spark, small_dir).orderBy("path", "image_index").limit(3)
    rows = render_png(table).collect()
    grey = render_png(table, greyscale=True).collect()
    for i, (r, g) in enumerate(zip(rows, grey)):
        (tmp_path / f"rgb-{i}.png").write_bytes(bytes(r.png))
        (tmp_path / f"grey-{i}.png").write_bytes(bytes(g.png))
    images = spark.read.format("image").load(str(tmp_path)).select(
        F.col("image.origin").alias("origin"), "image.height", "image.width", "image.nChannels", "image.data")
    decoded = {r.origin.rsplit("/", 1)[-1]: r for r in images.collect()}
    for i, r in enumerate(rows):
        px = list(r.pixels)
        rgb = decoded[f"rgb-{i}.png"]
        assert (rgb.height, rgb.width, rgb.nChannels) == (28, 28, 3)
        data = bytes(rgb.data)  # stored as B, G, R per pixel
        assert [data[3 * k] for k in range(784)] == px
        assert all(data[3 * k + 1] == 0 and data[3 * k + 2] == 0 for k in range(784))
        g = decoded[f"grey-{i}.png"]
        assert g.nChannels == 1 and list(bytes(g.data)) == px


def test_pixels_are_decoded_a_few_images_at_a_time():
    import pyarrow as pa
    from quarry.sources.idx import decoded
    raw = [None if i % 400 == 7 else bytes((i + k) % 256 for k in range(784)) for i in range(1300)]
    batch = pa.RecordBatch.from_pydict({"image_index": range(1300), "pixel_bytes": pa.array(raw, pa.binary())})
    parts = list(decoded(iter([batch])))
    assert max(p.num_rows for p in parts) <= 500
    assert [v for p in parts for v in p["pixels"].to_pylist()] == [None if b is None else list(b) for b in raw]
    assert [i for p in parts for i in p["image_index"].to_pylist()] == list(range(1300))


def test_csv_lines_of_many_images(spark, tmp_path):
    n = 1100
    pixels = bytes((i * 7) % 251 for i in range(784 * n))
    name = "/made/up/train-{}-00000.idx{}-ubyte"
    files = [(name.format("images", 3), struct.pack(">4I", 2051, n, 28, 28) + pixels), (name.format("labels", 1), struct.pack(">2I", 2049, n) + bytes(i % 10 for i in range(n)))]
    spark.createDataFrame([(p, len(c), c) for p, c in files], "path string, length long, content binary").write.parquet(f"{tmp_path}/idx_shards.parquet")
    lines = Q.idx_to_labeled_csv(spark, str(tmp_path))
    assert "MapInArrow" in lines._jdf.queryExecution().toString()
    assert {r.image_index: r.line for r in lines.collect()} == {i: ",".join(map(str, [i % 10, *pixels[784 * i:784 * i + 784]])) for i in range(n)}
