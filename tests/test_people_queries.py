import pytest


def test_json_typing_rules(spark):
    from quarry.sources.records import parse_json_records, JSON_INTEGER, JSON_STRING, JSON_NUMBER
    lines = spark.createDataFrame(
        [('{"id": 1, "name": " Ann ", "age": "34"}',), ('{"age":30.5,"id":2}',), ("",),
         ('{"id":3',), ("[1, 2]",), ('{"id": 4} trailing',), ('{"name":"\\u4e2d","salary":12}',)],
        "value string")
    parsed = parse_json_records(lines, {"id": JSON_INTEGER, "name": JSON_STRING, "age": JSON_INTEGER,
                                        "salary": JSON_NUMBER})
    rows = sorted(map(tuple, parsed.valid.collect()), key=str)
    assert rows == sorted([(1, " Ann ", None, None), (2, None, None, None), (None, "中", None, 12.0)], key=str)
    assert sorted(r.value for r in parsed.invalid.collect()) == sorted(['{"id":3', "[1, 2]", '{"id": 4} trailing'])
