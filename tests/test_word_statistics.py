"""Merged word summaries against exact statistics."""

import re
from collections import defaultdict

import pytest

from quarry.operators.sketches import word_statistics, word_summaries
from quarry.queries.text import folder_word_statistics
from quarry.tables import read_table


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_folders_within_the_stated_errors(spark, request, which):
    base = request.getfixturevalue(which)
    words, files = defaultdict(list), defaultdict(set)
    for r in read_table(spark, base, "corpus_lines").collect():
        for folder in (r.path.rpartition("/")[0], None):
            files[folder].add(r.path)
            words[folder] += [w for w in re.split(r"[ \t\n\x0b\f\r]+", r.value) if w]
    found = folder_word_statistics(spark, base).collect()
    assert len(found) == len(files) and {r.folder for r in found} == set(files)
    for r in found:
        exact = words[r.folder]
        assert (r.files, r.tokens) == (len(files[r.folder]), len(exact))
        assert abs(r.distinct_words - len(set(exact))) <= 0.05 * len(set(exact))
        for share, value in ((0.5, r.median_length), (0.9, r.p90_length)):
            assert sum(len(w) < value for w in exact) <= (share + 0.02) * len(exact)
            assert sum(len(w) <= value for w in exact) >= (share - 0.02) * len(exact)


def test_files_without_words(spark):
    lines = spark.createDataFrame([("a", " "), ("b", ""), ("c", None)], "path string, value string")
    assert [tuple(r) for r in word_statistics(word_summaries(lines)).collect()] == [(3, 0, 0.0, None, None)]
    assert word_statistics(word_summaries(lines.limit(0)), "path").count() == 0
