import os

from eventflow import cli


def test_cli_writes_the_result_table(spark, sf0001, scratch):
    out = os.path.join(scratch, "hot_items")
    cli.main(["hot_items", "--input", sf0001, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["window_end", "rank", "item_id", "view_count"] and written.count() > 0
