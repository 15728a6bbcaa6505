"""Hand-written person and salary lines (made up for the test) exercising the join rules."""
from quarry.sources.records import parse_json_records


def _records(spark, lines, fields):
    return parse_json_records(spark.createDataFrame([(l,) for l in lines], "value string"), fields).valid


PEOPLE = ['{"id": 1, "name": "Ann", "age": 30}', '{"id": 1, "name": "Ann", "age": 30}',
          '{"id": 2, "name": "Bo ", "age": 40}', '{"id": null, "name": "Cy", "age": 50}',
          '{"id": 3, "age": 60}', '{"id": "4", "name": "Di", "age": 70}', '{"id": 5, "name": "Ed"}']
SALARY = ['{"id": 1, "name": "Ann", "salary": 100}', '{"id": 1, "name": "ANN", "salary": 200.5}',
          '{"id": 2, "name": "Bo", "salary": 300}', '{"id": null, "name": "Cy", "salary": 400}',
          '{"id": 5, "name": "Ed", "salary": "500"}', '{"id": 6, "name": "Ann", "salary": 600}']


def test_tie_at_rank_k(spark):
    from quarry.operators.wordcount import top_words_per_key
    # twelve words once each and one word twice: ranks 2-10 go to the smallest words
    words = " ".join(["z", "z"] + [chr(ord("a") + i) for i in range(12)])
    lines = spark.createDataFrame([("f", words)], "path string, value string")
    got = [(r.rank, r.word, r.cnt) for r in top_words_per_key(lines, "path", 10).orderBy("rank").collect()]
    assert got == [(1, "z", 2)] + [(i + 2, chr(ord("a") + i), 1) for i in range(9)]
