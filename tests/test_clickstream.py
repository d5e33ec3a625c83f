import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventflow.plans import clickstream as cs
from tests.compare import assert_same

CASES = [
    (cs.item_window_counts, cs.ITEM_WINDOW_COUNTS_SQL),
    (cs.hot_items, cs.HOT_ITEMS_SQL),
    (cs.hot_items_report, cs.HOT_ITEMS_REPORT_SQL),
    (cs.hot_items_sql, cs.HOT_ITEMS_SQL_SQL),
    (cs.behavior_tumbling_counts, cs.BEHAVIOR_TUMBLING_COUNTS_SQL),
    (cs.event_watermark, cs.EVENT_WATERMARK_SQL),
    (cs.behavior_interval_join, cs.BEHAVIOR_INTERVAL_JOIN_SQL),
    (cs.session_join, cs.SESSION_JOIN_SQL),
    (cs.session_join_arrival, cs.SESSION_JOIN_ARRIVAL_SQL),
    (cs.tumbling_count_late, cs.TUMBLING_COUNT_LATE_SQL),
    (cs.late_rows_side_output, cs.LATE_ROWS_SIDE_OUTPUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    n = assert_same(job(spark, base), base, sql)
    assert n > 0


def test_hot_items_statement_ranks_ties_gaps_and_copies(spark, scratch):
    clicks = [(item, 7200, "pv") for item in range(20, 0, -1)]  # more than five items seen in the very same windows
    clicks += [(20, 7499, "pv"), (20, 7500, "pv"), (20, 10800, "pv"), (19, 11099, "pv"), (18, 11100, "pv")]
    clicks += [(7, 7200, "pv")] * 2 + [(3, -1, "pv"), (3, 0, "pv"), (4, -300, "pv"), (5, 90000, "pv")]
    clicks += [(None, 7200, "pv"), (1, 7200, "PV"), (1, 7200, None), (1, 7200, "buy")]
    items, times, behaviors = zip(*clicks, strict=True)
    rows = {"item_id": pa.array(items, pa.int64()), "ts": pa.array(times, pa.int64()), "behavior": pa.array(behaviors, pa.string())}
    pq.write_table(pa.table(rows), scratch + "/user_behavior.parquet")
    expected = """
        WITH c AS (SELECT item_id, (floor(ts / 300)::BIGINT * 300 + 300 * k) AS e, count(*) AS cnt FROM user_behavior, range(1, 13) t(k)
                   WHERE behavior = 'pv' AND item_id IS NOT NULL GROUP BY ALL)
        SELECT make_timestamp(e * 1000000) AS window_end, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS row_num, item_id, cnt
        FROM c QUALIFY row_num <= 5"""
    assert assert_same(cs.hot_items_sql(spark, scratch), scratch, expected) > 100
