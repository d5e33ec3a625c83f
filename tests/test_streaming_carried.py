import os

import pytest

from eventflow.plans import visits, words
from eventflow.streaming import carried
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visit_changelog_stream_equals_batch(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(carried.web_visit_changelog_stream(spark, base), base, visits.WEB_VISIT_CHANGELOG_SQL) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marker_stream_equals_batch(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(carried.flush_on_marker_stream(spark, base), base, words.FLUSH_ON_MARKER_SQL) > 0


def test_marker_buffer_survives_restarts(spark, sf001):
    out = carried.flush_on_marker_stream(spark, sf001, chunks=7)
    assert assert_same(out, sf001, words.FLUSH_ON_MARKER_SQL) > 0
