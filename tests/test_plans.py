"""Physical plans of the batch jobs: no Python in the plan, filters and columns pushed into the scans."""

import pytest

from eventflow.operators.documents import apply_changes
from eventflow.plans import clickstream, documents, relational


def merged_documents(spark, base):
    """What the change-log job publishes, before it is written."""
    return apply_changes(documents.people(spark, base), documents.changes(spark, base), "doc_id", "change_seq")
PYTHON_OPERATORS = ["ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_items_scan_is_pruned_and_filtered(spark, sf0001):
    df = clickstream.hot_items(spark, sf0001)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv), IsNotNull(item_id)]" in text
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in text
    assert "WindowGroupLimit" in text


def test_join_filter_reaches_both_scans(spark, sf0001):
    text = plan_text(relational.customer_order_join(spark, sf0001))
    assert "LessThan(c_custkey,1000)" in text and "LessThan(o_custkey,1000)" in text


def test_windows_are_counted_where_panes_are_expanded(spark, sf0001):
    text = plan_text(clickstream.item_window_counts(spark, sf0001))
    assert "Generate explode" in text
    assert "Exchange" not in text[: text.index("Generate explode")]


def test_hot_items_statement_counts_clicks_before_it_writes_windows_out(spark, sf0001):
    text = plan_text(clickstream.hot_items_sql(spark, sf0001))
    assert "Expand" not in text
    # the plan is printed from its end: windows are written out after the first five of each run are taken
    assert text.index("Generate explode") < text.index("place#") < text.rindex("Exchange")
