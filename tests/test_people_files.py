"""People and salaries from multi-line JSON files, and ids that a join loses (all records made up)."""

from collections import Counter

import pytest
from quarry.sources.files import scan_json_fields


def test_no_element_of_a_large_file_is_lost(spark, tmp_path):
    with (tmp_path / "large.json").open("w") as file:  # 144 MB, more than one variant can hold
        file.write("[" + ",\n".join(f'{{"id": {i}, "note": "{"x" * 4_000_000}"}}' for i in range(36)) + "]")
    ids = scan_json_fields(spark, str(tmp_path / "large.json"), ["id"]).selectExpr("CAST(id AS bigint)").collect()
    assert sorted(r.id for r in ids) == list(range(36))


def test_json_elements_that_are_no_objects(spark, tmp_path):
    for i, odd in enumerate(("5", "null", '"x"', "[1]", '[{"id": 7}]', "{}")):
        (tmp_path / f"{i}.json").write_text(f'[{{"id": 1}},\n {odd}, {{"id": 2.5}}]', "utf-8-sig" if i % 2 else "utf-8")
        (tmp_path / f"{i}-alone.json").write_text(f"[{odd}]")
    found = scan_json_fields(spark, str(tmp_path), ["id", "name"]).collect()
    assert Counter((r.id and str(r.id), r.name) for r in found) == Counter({("1", None): 6, ("2.5", None): 6, (None, None): 12})


def test_broken_json_files_are_errors(spark, tmp_path):
    for i, text in enumerate(('[{"id": 1},\n {"id"', '[{"id": {"a": 1, "a": 2}},\n {"id": 3}]')):  # broken for the test
        (tmp_path / f"{i}.json").write_text(text)
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            scan_json_fields(spark, str(tmp_path / f"{i}.json"), ["id"]).collect()
