import pytest

from quarry.queries import text as Q
from tests.oracle import assert_same_rows

CASES = [
    (Q.text_word_count, Q.TEXT_WORD_COUNT_SQL),
    (Q.whitespace_word_count, Q.WHITESPACE_WORD_COUNT_SQL),
    (Q.word_frequency_ranks, Q.WORD_FREQUENCY_RANKS_SQL),
    (Q.word_count_per_file, Q.WORD_COUNT_PER_FILE_SQL),
    (Q.top_words_per_file, Q.TOP_WORDS_PER_FILE_SQL),
    (Q.stop_filtered_word_count, Q.STOP_FILTERED_WORD_COUNT_SQL),
    (Q.lowercase_token_count, Q.LOWERCASE_TOKEN_COUNT_SQL),
    (Q.english_keywords_per_file, Q.ENGLISH_KEYWORDS_PER_FILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), base, sql)
