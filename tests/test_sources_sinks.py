"""Round trips through the file sources and sinks, on small inputs written by the tests."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.sources import files


def test_whole_files_keep_odd_names(spark, tmp_path):
    names = ["plain.txt", "q3+q4 50% 22.txt", "新闻 一.txt", "empty.txt"]
    for i, name in enumerate(names):
        (tmp_path / name).write_text("" if name == "empty.txt" else f"line one {i}\n\nline two\n", encoding="utf-8")
    got = {os.path.basename(r.path.replace("file:", "")): r.content
           for r in files.scan_whole_files(spark, str(tmp_path / "*.txt")).collect()}
    assert set(got) == set(names) and got["empty.txt"] == ""
    assert got["q3+q4 50% 22.txt"] == "line one 1\n\nline two\n"


def test_json_array_files(spark, tmp_path):
    (tmp_path / "people.json").write_text('[\n {"name": "Ann", "age": 30, "id": 1},\n {"name": "Bo", "id": 2}\n]\n')
    rows = files.scan_json_array(spark, str(tmp_path / "people.json"))
    assert rows.columns == ["age", "id", "name"]
    assert sorted((tuple(r) for r in rows.collect()), key=str) == sorted([(30, 1, "Ann"), (None, 2, "Bo")], key=str)


def test_libsvm_reader_agrees_with_line_parser(spark, tmp_path):
    from quarry.sources.records import parse_libsvm_lines
    text = "1.5 1:2 3:4\n-2 2:1.5 4:-3\n0 1:1\n"
    (tmp_path / "a.txt").write_text(text)
    read = files.scan_libsvm(spark, str(tmp_path / "a.txt"), num_features=4).collect()
    parsed = parse_libsvm_lines(spark.createDataFrame([(l,) for l in text.splitlines()], "value string")).valid.collect()
    a = sorted((r.label, tuple(r.features.indices), tuple(r.features.values)) for r in read)
    b = sorted((r.label, tuple(r.indices), tuple(r.values)) for r in parsed)
    assert a == b


def test_word_count_text_sink(spark, tmp_path):
    from quarry.queries.text import word_count_job
    src = tmp_path / "in.txt"
    src.write_text("a b a\n\n b  c\na\n")
    out = str(tmp_path / "out")
    word_count_job(spark, str(src), out)
    lines = [l for f in sorted(os.listdir(out)) if f.startswith("part-")
             for l in open(os.path.join(out, f), encoding="utf-8").read().splitlines()]
    assert lines == ["(a,3)", "(,2)", "(b,2)", "(c,1)"]
    with pytest.raises(Exception):
        word_count_job(spark, str(src), out)


def test_single_space_edge_cases(spark):
    from quarry.functions.text import split_single_space, split_whitespace_runs, lowercase_tokens
    df = spark.createDataFrame([("",), ("  ",), (" A  b  ",), ("a\tb",)], "v string")
    assert [r[0] for r in df.select(split_single_space("v")).collect()] == [[""], [], ["", "A", "", "b"], ["a\tb"]]
    assert [r[0] for r in df.select(split_whitespace_runs("v")).collect()] == [[""], [], ["", "A", "b"], ["a", "b"]]
    assert [r[0] for r in df.select(lowercase_tokens("v")).collect()] == [[""], [], ["", "a", "", "b"], ["a", "b"]]


def test_csv_sink_round_trip(spark, tmp_path):
    from quarry.operators.images import labeled_csv_line, write_csv_lines
    from quarry.sources.records import parse_labeled_csv
    rows = [(7, list(range(784))), (0, [255] * 784)]
    df = spark.createDataFrame(rows, "label int, pixels array<int>")
    out = str(tmp_path / "csv")
    write_csv_lines(df.select(labeled_csv_line(F.col("label"), F.col("pixels")).alias("line")), out)
    back = parse_labeled_csv(spark.read.text(out).withColumn("path", F.lit("x")))
    assert back.invalid.count() == 0
    assert sorted((r.label, tuple(r.features)) for r in back.valid.collect()) == \
        sorted((float(l), tuple(float(p) for p in px)) for l, px in rows)


def test_pluggable_segmenter_drops_punctuation_and_untagged(spark):
    from quarry.operators.segmenters import segment_with

    def stub(text):
        # A made-up segmenter: Han characters tagged n, punctuation w, digits untagged.
        for ch in text:
            if ch.isdigit():
                yield ch, None
            elif ch in "，。":
                yield ch, "w"
            elif not ch.isspace():
                yield ch, "n"

    arts = spark.createDataFrame([("p1", "中文，3好。"), ("p2", "")], "path string, content string")
    got = [tuple(r) for r in segment_with(arts, stub, stop_words=["好"]).orderBy("path", "pos").collect()]
    assert got == [("p1", 0, "中", "n"), ("p1", 1, "文", "n")]


def test_vector_form_keywords_equal_row_form(spark, small_dir):
    from quarry.queries import news
    rows = {(r.path, r.rank): (r.term, r.weight) for r in news.news_keywords_top10(spark, small_dir).collect()}
    vec = {(r.path, r.rank): (r.term, r.weight) for r in news.news_keywords_vector_form(spark, small_dir).collect()}
    assert vec.keys() == rows.keys()
    for key, (term, weight) in rows.items():
        assert abs(vec[key][1] - weight) < 1e-6


def test_keywords_job_reads_whole_files(spark, tmp_path):
    from quarry.queries import news
    folder = tmp_path / "news" / "keji"
    folder.mkdir(parents=True)
    # made-up articles; the second name holds a space, '+' and '%'
    (folder / "一.txt").write_text("共同研究，alpha。\r\n共同 的", encoding="utf-8")
    (folder / "q3+q4 50% 22.txt").write_text("共同 beta beta", encoding="utf-8")
    (folder / "stop.txt").write_text("的\n。\n", encoding="utf-8")
    stops = tmp_path / "stop-words.txt"
    stops.write_text("的\n，\n", encoding="utf-8")
    got = news.keywords_job(spark, str(tmp_path / "news" / "*" / "*.txt"), str(stops)).collect()
    by_article = {}
    for r in got:
        by_article.setdefault(r.article, []).append((r.rank, r.term, r.weight))
    # stop.txt is an article too (it counts in N) but keeps no term
    assert set(by_article) == {"一.txt", "q3+q4 50% 22.txt"}
    top = sorted(by_article["q3+q4 50% 22.txt"])
    assert top[0][1] == "beta" and top[0][2] == round(2 * __import__("math").log(4 / 2), 6)


def test_idx_to_csv_job_over_binary_files(spark, tmp_path):
    import struct
    from quarry.queries.images import idx_to_csv_job
    folder = tmp_path / "idx"
    folder.mkdir()
    pixels = [bytes((i * 7 + j) % 256 for j in range(784)) for i in range(3)]
    (folder / "train-images-00000.idx3-ubyte").write_bytes(struct.pack(">IIII", 2051, 3, 28, 28) + b"".join(pixels))
    (folder / "train-labels-00000.idx1-ubyte").write_bytes(struct.pack(">II", 2049, 3) + bytes([4, 0, 9]))
    (folder / "t10k-labels-00001.idx1-ubyte").write_bytes(struct.pack(">II", 2049, 1) + bytes([1]))
    out = str(tmp_path / "csv")
    problems = idx_to_csv_job(spark, str(folder / "*"), out).collect()
    assert [p.reason for p in problems] == ["label file has no image file"]
    lines = sorted(l for f in os.listdir(out) if f.startswith("part-")
                   for l in open(os.path.join(out, f)).read().splitlines())
    want = sorted(",".join(map(str, [lab] + list(px))) for lab, px in zip([4, 0, 9], pixels))
    assert lines == want


def test_empty_articles_count_in_keyword_weights(spark, tmp_path):
    import math
    from quarry.queries import news
    for name, text in (("a", "apple pear"), ("b", "pear"), ("c", "")):
        (tmp_path / f"{name}.txt").write_text(text)
    (tmp_path / "stops").write_text("the\n")
    got = {(r.article, r.term): r.weight for r in news.keywords_job(spark, str(tmp_path / "*.txt"), str(tmp_path / "stops")).collect()}
    assert got[("a.txt", "apple")] == round(math.log(4 / 2), 6)
