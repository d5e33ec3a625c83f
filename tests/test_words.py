import os

import pytest

from eventflow.plans import words as wd
from tests.compare import assert_same

CASES = [
    (wd.tokenize_lines, wd.TOKENIZE_LINES_SQL),
    (wd.word_count, wd.WORD_COUNT_SQL),
    (wd.running_word_count, wd.RUNNING_WORD_COUNT_SQL),
    (wd.running_word_fold, wd.RUNNING_WORD_FOLD_SQL),
    (wd.word_count_arrival_windows, wd.WORD_COUNT_ARRIVAL_WINDOWS_SQL),
    (wd.flush_on_marker, wd.FLUSH_ON_MARKER_SQL),
    (wd.co_map_streams, wd.CO_MAP_STREAMS_SQL),
    (wd.co_flat_map_streams, wd.CO_FLAT_MAP_STREAMS_SQL),
    (wd.co_running_counter, wd.CO_RUNNING_COUNTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(job(spark, base), base, sql) > 0


def _lines(spark, texts):
    import datetime as dt

    rows = [(i, dt.datetime(2024, 1, 1, 0, 0, i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "seq long, arrival timestamp, line string")


def test_split_rules(spark):
    lines = _lines(spark, ["one world one dream", "", " ,", "a,,b, ", " lead", "x"])
    toks = wd.tokens_of(lines).select("seq", "pos", "token").collect()
    by_line = {}
    for r in toks:
        by_line.setdefault(r.seq, []).append((r.pos, r.token))
    assert [t for _, t in sorted(by_line[0])] == ["one", "world", "one", "dream"]
    assert by_line[1] == [(0, "")]
    assert 2 not in by_line
    assert [t for _, t in sorted(by_line[3])] == ["a", "", "b"]
    assert [t for _, t in sorted(by_line[4])] == ["", "lead"]


def test_marker_flush(spark):
    lines = _lines(spark, ["a b END END c"])
    out = wd.flush_on_marker_of(wd.tokens_of(lines)).collect()
    assert [(r.token_count, r.text) for r in out] == [(2, " a b")]
