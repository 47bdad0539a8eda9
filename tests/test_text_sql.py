"""Text, grid and point-line queries against their reference SQL."""

import pytest

from centrum.plans import text
from tests.oracle import assert_same

CASES = [
    (text.tokenize, text.TOKENIZE_SQL),
    (text.word_counts, text.WORD_COUNT_SQL),
    (text.word_count_job, text.WORD_COUNT_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.pairs_write, text.PAIRS_WRITE_SQL),
    (text.documents_word_count, text.DOCUMENTS_WORD_COUNT_SQL),
    (text.run_grid, text.RUN_GRID_SQL),
    (text.point_lines_read, text.POINT_LINES_READ_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)
